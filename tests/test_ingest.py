"""Incremental ingestion: each key once, restarts, failing sinks and replaces, on invented files."""

import os
from datetime import date, datetime

import pytest

from lakeform.jobs import load
from lakeform.jobs.load import load_append, load_each
from lakeform.plans.catalog import contract_for
from lakeform.sinks.ledger import LEDGER_SCHEMA, Ledger
from lakeform.sinks.tables import PathTarget
from lakeform.sources.lake import read_lake

RUN = date(2024, 3, 15)
ROUTES_HEADER = "route_id,agency_id,route_short_name,route_long_name,route_type,route_color,route_text_color\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def listing(spark, rows):
    return spark.createDataFrame(
        [(k, datetime(2024, 1, 1, 0, p), p, 10, e) for k, p, e in rows],
        "object_key string, listed_at timestamp_ntz, poll_id bigint, size_bytes bigint, etag string",
    )


def landing(scratch):
    land = f"{scratch}/landing"
    write(f"{land}/sptrans/routes_1.txt", ROUTES_HEADER + "R1,1,a,A,3,FFFFFF,000000\nR2,1,b,B,3,,\n")
    write(f"{land}/sptrans/routes_2.txt", ROUTES_HEADER + "R3,2,c,C,3,FFFFFF,000000\n")
    write(f"{land}/dimensoes/dm_turno_b.csv", "id_turno;turno\n1;Manhã\n2;Noite\n")
    write(f"{land}/dimensoes/dm_turno_a.csv", "id_turno;turno\n1;Matutino\n")
    write(f"{land}/dimensoes/dm_turno_c.csv", "id_turno;turno\n9;Depois\n")
    return land


class BrokenTarget(PathTarget):
    """A table target whose database is down."""

    def append(self, df, table, on_staged=None):
        raise RuntimeError("database unavailable")


def test_failed_second_sink_does_not_repeat_the_first(spark, scratch):
    land = landing(scratch)
    c = contract_for("ROUTES_SPTRANS")
    ledger = Ledger(f"{scratch}/ledger")
    keys = ["sptrans/routes_1.txt"]
    try:
        load_append(spark, land, keys, c, RUN, f"{scratch}/lake", BrokenTarget(f"{scratch}/tables"), ledger)
    except RuntimeError:
        pass
    tables = PathTarget(f"{scratch}/tables")
    load_append(spark, land, keys, c, RUN, f"{scratch}/lake", tables, ledger)
    load_append(spark, land, keys, c, RUN, f"{scratch}/lake", tables, ledger)
    assert read_lake(spark, f"{scratch}/lake", RUN, c).count() == 2
    assert tables.read(spark, "ROUTES_SPTRANS").count() == 2


def test_keys_with_encoded_characters_keep_their_names(spark, scratch):
    keys = [f"sptrans/routes{x}.txt" for x in ("_a", "+b", "%2B", " é", "%c+d")]
    for k in keys:
        write(f"{scratch}/landing/{k}", ROUTES_HEADER + "R1,1,a,A,3,,\n")
    report = load_append(spark, f"{scratch}/landing", keys, contract_for("ROUTES_SPTRANS"), RUN, f"{scratch}/lake", PathTarget(f"{scratch}/tables"))
    assert report.loaded == {k: 1 for k in keys}


def test_the_ledger_stays_short(spark, scratch):
    ledger = Ledger(f"{scratch}/ledger", fold_at=10)
    for k in range(45):
        ledger.fold(spark)
        ledger.record_rows(spark, [(f"k{k}", None, "route", "skipped", 0, k, "2024-03-15", None)])
    assert sorted(r.object_key for r in ledger.read(spark).collect()) == sorted(f"k{k}" for k in range(45))
    assert len([f for f in ledger.read(spark).inputFiles() if "/log-" in f]) <= 10
    assert ledger.handled(spark, []).count() == 45


def test_a_record_made_during_a_fold_is_kept(spark, scratch, monkeypatch):
    ledger, other = Ledger(f"{scratch}/ledger", fold_at=2), Ledger(f"{scratch}/ledger")
    row = lambda k: (k, None, "route", "skipped", 0, 1, "2024-03-15", None)
    for k in "ab":
        ledger.record_rows(spark, [row(k)])
    real = ledger._rows

    def rows_then_another_record(*args):
        found = spark.createDataFrame(real(*args).collect(), LEDGER_SCHEMA)
        other.record_rows(spark, [row("c")])
        return found

    monkeypatch.setattr(ledger, "_rows", rows_then_another_record)
    ledger.fold(spark)
    assert sorted({r.object_key for r in other.read(spark).collect()}) == ["a", "b", "c"]


class Stopped(BaseException):
    """The process ends here; not an error that a job may handle."""


def stop_at(monkeypatch, owner, name, nth, after):
    """End the run just before or after the ``nth`` call of a function."""
    real, calls = getattr(owner, name), []

    def call(*args, **kwargs):
        calls.append(1)
        if len(calls) == nth and not after:
            raise Stopped
        result = real(*args, **kwargs)
        if len(calls) == nth:
            raise Stopped
        return result

    monkeypatch.setattr(owner, name, call)


def test_loads_of_many_files_read_the_ledger_once_for_all(spark, scratch, monkeypatch):
    land, c, lake = f"{scratch}/landing", contract_for("ROUTES_SPTRANS"), f"{scratch}/lake"
    keys = [f"sptrans/routes_{i}.txt" for i in range(6)]
    for i, k in enumerate(keys):
        write(f"{land}/{k}", ROUTES_HEADER + f"R{i},1,a,A,3,,\nR{i},1,a,A,3,,\n")
    ledger, tables = Ledger(f"{scratch}/ledger"), PathTarget(f"{scratch}/tables")
    load_append(spark, land, keys[:1], c, RUN, lake, tables, ledger, single_file=True)
    reads, real = [], Ledger.read
    monkeypatch.setattr(Ledger, "read", lambda self, spark: reads.append(1) or real(self, spark))
    reports = load_each(spark, land, keys, c, RUN, lake, tables, ledger, 1)
    assert len(reads) == 2
    assert [r.loaded for r in reports] == [{k: 2} for k in keys]
    load_each(spark, land, keys, c, RUN, lake, tables, ledger, 7)
    want = sorted(f"R{i}" for i in range(6) for _ in range(2))
    assert sorted(r.ID_ROTA for r in tables.read(spark, c.target).collect()) == want
    rows = read_lake(spark, lake, RUN, c)
    assert sorted(r.ID_ROTA for r in rows.collect()) == want and len(rows.inputFiles()) == 6
