"""Every contract puts each header's value into its column, with its type.

``expected_columns.txt`` states the published layout of all tables: for each
header of a landed file the column that it fills and the column's type.
"""

import os
from datetime import date

import pytest

from lakeform.plans.catalog import CONTRACTS, contract_for
from lakeform.plans.contract import conform

LAYOUT: dict[str, list[list[str]]] = {}
with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), "expected_columns.txt"), encoding="utf-8") as f:
    for line in f.read().splitlines():
        if line.startswith("["):
            LAYOUT[line[1:-1]] = columns = []
        else:
            columns.append(line.split(" -> "))


def test_every_contract_has_a_layout():
    assert {c.target for c in CONTRACTS} == LAYOUT.keys()


@pytest.mark.parametrize("target", sorted(LAYOUT))
def test_each_value_lands_in_its_column(spark, target):
    # A made-up row: every column holds its own number. The file has its columns in another order.
    values = {header: str(k + 10) for k, (header, _) in enumerate(LAYOUT[target])}
    headers = sorted(values, reverse=True)
    raw = spark.createDataFrame([tuple(values[h] for h in headers)], ", ".join(f"`{h}` string" for h in headers))
    out = conform(raw, contract_for(target), date(2024, 3, 15))
    row, kinds = out.first().asDict(), dict(out.dtypes)
    for header, column in LAYOUT[target]:
        name, kind = column.rsplit(" ", 1)
        assert kinds[name] == kind
        assert row.pop(name) == {"string": str, "bigint": int, "int": int, "double": float}[kind](values[header])
    assert row == {"DATA_PROCESSAMENTO": "15/03/2024"}
