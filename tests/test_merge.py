"""Persistent merges: idempotent upserts and type-2 history, on invented rows."""

from datetime import date, datetime

from lakeform.jobs.merge import merge_history_files, upsert_files
from lakeform.sinks.ledger import Ledger
from lakeform.sinks.tables import PathTarget

RUN = date(2024, 3, 15)


def test_upsert_is_idempotent_and_batch_independent(spark, scratch):
    rows = spark.createDataFrame(
        [("f1", 1, "k", "old"), ("f2", 1, "k", "new"), ("f2", 2, "j", "x")],
        "source_key string, line_no bigint, id string, v string",
    )
    tables, ledger = PathTarget(f"{scratch}/t"), Ledger(f"{scratch}/l")
    upsert_files(spark, rows.where("source_key = 'f1'"), tables, "T", ledger, ["id"], ["source_key", "line_no"], RUN)
    upsert_files(spark, rows, tables, "T", ledger, ["id"], ["source_key", "line_no"], RUN)
    again = upsert_files(spark, rows, tables, "T", ledger, ["id"], ["source_key", "line_no"], RUN)
    got = sorted((r.id, r.v, r.versions) for r in again.collect())
    assert got == [("j", "x", 1), ("k", "new", 2)]


def test_history_closes_changed_and_vanished_routes(spark, scratch):
    rows = spark.createDataFrame(
        [("s1", "A", "red"), ("s1", "B", "blue"), ("s2", "A", "red"), ("s2", "B", "green"),
         ("s3", "A", "red"), ("s3", "C", None)],
        "source_key string, ID_ROTA string, color string",
    )
    t = {"s1": datetime(2024, 1, 1), "s2": datetime(2024, 2, 1), "s3": datetime(2024, 3, 1)}
    tables, ledger = PathTarget(f"{scratch}/t"), Ledger(f"{scratch}/l")
    merge_history_files(spark, rows, [("s2", t["s2"]), ("s1", t["s1"])], tables, "H", ledger, "ID_ROTA", ["color"], RUN)
    h = merge_history_files(spark, rows, list(t.items()), tables, "H", ledger, "ID_ROTA", ["color"], RUN)
    got = sorted((r.ID_ROTA, r.color, r.valid_from, r.valid_to) for r in h.collect())
    assert got == [
        ("A", "red", t["s1"], None),
        ("B", "blue", t["s1"], t["s2"]),
        ("B", "green", t["s2"], t["s3"]),
        ("C", None, t["s3"], None),
    ]


def test_history_takes_snapshots_in_any_order(spark, scratch):
    rows = spark.createDataFrame(
        [("s1", "A", "red"), ("s2", "A", "blue"), ("s2", "B", "x"), ("s3", "A", "red"), ("s3", "B", "x"), ("s4", "B", "x")],
        "source_key string, ID_ROTA string, color string",
    )
    t = {f"s{k}": datetime(2024, k, 1) for k in range(1, 5)}

    def history(batches, name):
        tables, ledger, seen = PathTarget(f"{scratch}/{name}"), Ledger(f"{scratch}/{name}-l"), []
        for batch in batches:
            seen += batch
            h = merge_history_files(spark, rows, [(k, t[k]) for k in seen], tables, "H", ledger, "ID_ROTA", ["color"], RUN)
        return sorted((r.ID_ROTA, r.color, r.valid_from, r.valid_to is None, r.valid_to or t["s1"]) for r in h.collect())

    want = history([["s1", "s2", "s3", "s4"]], "once")
    assert len(want) == 4
    assert history([["s1"], ["s4"], ["s2"], ["s3"]], "late") == want
    assert history([["s3"], ["s1", "s4"], ["s2"]], "first") == want


def test_a_stop_before_the_record_does_not_merge_twice(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([("f1", 1, "k", "v")], "source_key string, line_no bigint, id string, v string")
    tables, ledger = PathTarget(f"{scratch}/t"), Ledger(f"{scratch}/l")
    merge = lambda: upsert_files(spark, rows, tables, "T", ledger, ["id"], ["source_key", "line_no"], RUN)
    for stop in ("replace", "record"):
        with monkeypatch.context() as m:
            real, calls = ledger.record_rows, []

            def record(spark, entries):
                calls.append(1)
                if stop == "record" and len(calls) == 2 or stop == "replace" and len(calls) == 1:
                    raise KeyboardInterrupt
                real(spark, entries)

            m.setattr(ledger, "record_rows", record)
            try:
                merge()
            except KeyboardInterrupt:
                pass
    assert [r.versions for r in merge().collect()] == [1]
    assert [r.versions for r in merge().collect()] == [1]


def test_quarantine_law(spark, scratch):
    from lakeform.jobs.quarantine import load_with_quarantine
    from lakeform.plans.catalog import contract_for
    from lakeform.sources.lake import read_lake

    c = contract_for("FIES")
    # Invented rows: one clean, one with a decimal-comma integer, one with junk income, one blank.
    base = {f.source: ("1" if f.kind == "bigint" else "2,5" if f.kind == "comma_double" else "x") for f in c.fields}
    bad_int = dict(base, **{"Ano do processo seletivo": "2.020,0"})
    bad_income = dict(base, **{"Renda familiar mensal bruta": "n/d", "Conceito": "SC"})
    blank = dict(base, **{"Ano do processo seletivo": "  ", "Renda familiar mensal bruta": None})
    rows = [("f", i + 2) + tuple(r[f.source] for f in c.fields) for i, r in enumerate([base, bad_int, bad_income, blank])]
    schema = "source_key string, line_no bigint, " + ", ".join(f"`{f.source}` string" for f in c.fields)
    raw = spark.createDataFrame(rows, schema)
    tables = PathTarget(f"{scratch}/t")
    rep = load_with_quarantine(raw, c, RUN, f"{scratch}/lake", tables, "Q")
    assert rep.clean_rows + rep.quarantined_rows == 4
    q = {r.line_no: r.failed for r in tables.read(spark, "Q").collect()}
    assert q == {3: ["ANO_PROCESSO_SELETIVO"], 4: ["RENDA_FAMILIAR_MENSAL_BRUTA", "COD_CONCEITO"]}
    repaired = tables.read(spark, "Q").where("line_no = 3").select("raw_row.*")
    assert repaired.first() == raw.where("line_no = 3").first()
    assert tables.read(spark, "FIES").count() == 2
    assert read_lake(spark, f"{scratch}/lake", RUN, c).count() == 2


def test_bounded_distinct_is_exact_for_small_groups(spark):
    from lakeform.operators.distinct import bounded_distinct
    from pyspark.sql import functions as F

    # Invented rows: a small group, a group of NULLs only, and a larger one.
    rows = [("a", f"p{i % 7}") for i in range(50)] + [("b", None)] * 3 + [("c", f"q{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: (r.n, r.rows) for r in bounded_distinct(df, ["g"], "v", "n", extra=[F.count("*").alias("rows")]).collect()}
    assert got["a"] == (7, 50) and got["b"] == (0, 3)
    assert got["c"][1] == 3000 and abs(got["c"][0] - 3000) <= 0.15 * 3000
