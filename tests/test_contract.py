"""Contracts: schemas, binding by header and single-projection plans."""

from datetime import date

import pytest

from lakeform.plans.catalog import CONTRACTS, contract_for
from lakeform.plans.contract import MissingColumns, conform, contract_schema

RUN = date(2024, 3, 15)


def test_catalog_shape():
    assert len(CONTRACTS) == 25
    assert sum(len(c.fields) for c in CONTRACTS) == 293
    kinds = {}
    for c in CONTRACTS:
        for f in c.fields:
            kinds[f.data_type.simpleString()] = kinds.get(f.data_type.simpleString(), 0) + 1
    assert kinds == {"string": 165, "bigint": 86, "int": 19, "double": 23}


def test_schema_ends_with_stamp():
    s = contract_schema(contract_for("IOT"))
    assert s.names == ["person_id", "time", "lat", "lon", "battery", "current_station", "DATA_PROCESSAMENTO"]


def test_binding_ignores_order_and_extra_columns(spark):
    c = contract_for("ROUTES_SPTRANS")
    cols = [f.source for f in c.fields]
    row = ["R1 ", " 7", "r", "long name ", "3.0", "FFFFFF", None]
    a = spark.createDataFrame([tuple(row)], ", ".join(f"`{n}` string" for n in cols))
    rev = list(reversed(cols)) + ["unused"]
    b = spark.createDataFrame([tuple(reversed(row)) + ("x",)], ", ".join(f"`{n}` string" for n in rev))
    ra, rb = conform(a, c, RUN).first(), conform(b, c, RUN).first()
    assert ra == rb
    assert ra.ID_ROTA == "R1" and ra.ID_AGENCIA == 7 and ra.TIPO_ROTA == 3
    assert ra.DATA_PROCESSAMENTO == "15/03/2024"


def test_binding_by_plain_header(spark):
    c = contract_for("FAT_IDD")
    names = [f.source.upper() for f in c.fields]
    df = spark.createDataFrame([tuple(["1"] * 10 + ["SC4"] + ["2020"] * 4 + ["0.5", "1,5"])],
                               ", ".join(f"`{n}` string" for n in names))
    r = conform(df, c, RUN).first()
    assert r.idd_faixa == 4 and r.numero_bruto_idd is None and r.proporcao_concluintes == 0.5


def test_missing_header_fails(spark):
    c = contract_for("IOT")
    df = spark.createDataFrame([("a", "b")], "person_id string, time string")
    with pytest.raises(MissingColumns) as e:
        conform(df, c, RUN)
    assert "lat" in e.value.missing


def test_conform_plan_has_no_exchange_or_python(spark):
    c = contract_for("FIES")
    df = spark.createDataFrame([tuple([" 1 "] * len(c.fields))], ", ".join(f"`{f.source}` string" for f in c.fields))
    plan = conform(df, c, RUN)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
