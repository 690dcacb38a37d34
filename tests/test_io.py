"""Delimited reading, lake and table sinks, on small files written by the tests."""

import os
from datetime import date


from lakeform.jobs.load import load_append, load_replace
from lakeform.plans.catalog import contract_for
from lakeform.sinks.ledger import Ledger
from lakeform.sinks.tables import PathTarget
from lakeform.sources.lake import read_lake

RUN = date(2024, 3, 15)
ROUTES = contract_for("ROUTES_SPTRANS")


def write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_reordered_headers_bind_by_name_and_bad_file_fails_alone(spark, scratch):
    land = f"{scratch}/landing"
    write(f"{land}/sptrans/routes_a.txt",
          "route_id,agency_id,route_short_name,route_long_name,route_type,route_color,route_text_color\n"
          "R1 , 1,r1,Long one ,3,FF0000,\"\"\nR2,2.7,r2,,3.0,,000000\n")
    write(f"{land}/sptrans/routes b[1].txt",
          "route_text_color,route_color,route_type,route_long_name,route_short_name,agency_id,route_id,extra\n"
          "111111,222222,3,L3,r3,3,R3,x\n")
    write(f"{land}/sptrans/routes_bad.txt", "route_id,agency_id\nR9,9\n")
    write(f"{land}/sptrans/routes_header_only.txt",
          "route_id,agency_id,route_short_name,route_long_name,route_type,route_color,route_text_color\n")
    keys = ["sptrans/routes_a.txt", "sptrans/routes b[1].txt", "sptrans/routes_bad.txt",
            "sptrans/routes_header_only.txt"]
    tables, ledger = PathTarget(f"{scratch}/tables"), Ledger(f"{scratch}/ledger")
    rep = load_append(spark, land, keys, ROUTES, RUN, f"{scratch}/lake", tables, ledger)
    assert set(rep.failed) == {"sptrans/routes_bad.txt"}
    assert rep.loaded == {"sptrans/routes_a.txt": 2, "sptrans/routes b[1].txt": 1, "sptrans/routes_header_only.txt": 0}
    got = {r.ID_ROTA: r for r in tables.read(spark, "ROUTES_SPTRANS").collect()}
    assert got["R1"].DESC_ROTA == "Long one" and got["R1"].COR_TEXTO_ROTA == ""
    assert got["R2"].ID_AGENCIA == 2 and got["R2"].DESC_ROTA is None and got["R2"].TIPO_ROTA == 3
    assert got["R3"].COR_TEXTO_ROTA == "111111" and got["R3"].ID_AGENCIA == 3
    # A second run with the same keys appends nothing more.
    load_append(spark, land, keys, ROUTES, RUN, f"{scratch}/lake", tables, ledger)
    assert tables.read(spark, "ROUTES_SPTRANS").count() == 3
    lake = read_lake(spark, f"{scratch}/lake", RUN, ROUTES)
    assert lake.count() == 3
    assert lake.schema == tables.read(spark, "ROUTES_SPTRANS").schema


def test_latin1_semicolon_file(spark, scratch):
    land = f"{scratch}/landing"
    c = contract_for("PROUNI")
    header = ";".join(f.source for f in c.fields)
    line = "2020;12;UNIVERSIDADE SÃO JOÃO; INTEGRAL;EAD;MEDICINA;NOTURNO;***.1-**;F;Parda;01/01/2000;N;SUL; SC ;CURITIBA"
    write(f"{land}/prouni/a.csv", header + "\n" + line + "\n", encoding="iso-8859-1")
    tables = PathTarget(f"{scratch}/tables")
    load_append(spark, land, ["prouni/a.csv"], c, RUN, f"{scratch}/lake", tables)
    r = tables.read(spark, "PROUNI").first()
    assert r.NOME_IES_BOLSA == "UNIVERSIDADE SÃO JOÃO" and r.UF_BENEFICIARIO == "SC" and r.TIPO_BOLSA == "INTEGRAL"
    back = read_lake(spark, f"{scratch}/lake", RUN, c).first()
    assert back.NOME_IES_BOLSA == "UNIVERSIDADE SÃO JOÃO"


def test_replace_keeps_old_table_when_read_fails(spark, scratch):
    land = f"{scratch}/landing"
    c = contract_for("DM_TURNO")
    write(f"{land}/dimensoes/dm_turno_1.csv", "id_turno;turno\n1;Matutino \n1;Noturno\n;Vazio\n")
    tables = PathTarget(f"{scratch}/tables")
    load_replace(spark, land, "dimensoes/dm_turno_1.csv", c, RUN, tables)
    before = sorted(tables.read(spark, "DM_TURNO").collect(), key=str)
    rep = load_replace(spark, land, "dimensoes/missing.csv", c, RUN, tables)
    assert "dimensoes/missing.csv" in rep.failed
    assert sorted(tables.read(spark, "DM_TURNO").collect(), key=str) == before
    assert [r.turno for r in before if r.id_turno == 1] and any(r.id_turno is None for r in before)
    assert "Matutino " in [r.turno for r in before]


def test_landing_listing_keys_are_relative(spark, scratch):
    from lakeform.sources.landing import list_landing

    land = f"{scratch}/landing"
    write(f"{land}/fies/2021/a b[1].csv", "x\n1\n")
    write(f"{land}/readme.txt", "hello\n")
    got = {r.object_key: r.size_bytes for r in list_landing(spark, land).collect()}
    assert got == {"fies/2021/a b[1].csv": 4, "readme.txt": 6}


def test_hidden_named_file_is_read_not_skipped(spark, scratch):
    land = f"{scratch}/landing"
    header = "route_id,agency_id,route_short_name,route_long_name,route_type,route_color,route_text_color\n"
    write(f"{land}/sptrans/_routes_hidden.txt", header + "H1,1,h,Hidden,3,,\n")
    write(f"{land}/sptrans/routes_plain.txt", header + "P1,1,p,Plain,3,,\n")
    tables = PathTarget(f"{scratch}/tables")
    rep = load_append(spark, land, ["sptrans/_routes_hidden.txt", "sptrans/routes_plain.txt"], ROUTES, RUN,
                      f"{scratch}/lake", tables)
    assert rep.loaded == {"sptrans/_routes_hidden.txt": 1, "sptrans/routes_plain.txt": 1}
    assert sorted(r.ID_ROTA for r in tables.read(spark, "ROUTES_SPTRANS").collect()) == ["H1", "P1"]
