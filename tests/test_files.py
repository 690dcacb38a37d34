"""Routing, unseen keys and snapshot winners on a listing made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from lakeform.operators.files import (
    duplicate_content_files,
    files_discover,
    files_route,
    files_snapshot_winner,
    files_unseen,
)

ROUTES = {
    "fies/anything.txt": "FIES",
    "enem/MICRODADOS_2021.csv": "ENEM_MICRODADOS",
    "enem/ITENS_PROVA_MICRODADOS.csv": "ENEM_MICRODADOS",
    "enem/ITENS_PROVA_2021.csv": "ENEM_ITENS_PROVA",
    "enem/microdados.csv": None,
    "FIES/a.csv": None,
    "sptrans/stops.txt": None,
    "sptrans/routes.txt": "ROUTES_SPTRANS",
    "fatos/fat_fies_fat_idd.csv": "FAT_IDD",
    "fatos/fat_fies_1.csv": "FAT_FIES",
    "dimensoes/categoria_administrativa.csv": "DM_CATEGORIA_ADMINISTRATIVA",
    "dimensoes/dm_grau_curso.csv": "DM_GRAU_CURSO",
    "dimensoes/dm_instituicao_ensino.csv": None,
    "dimensoes/dm_situacao_inscricao_fies.csv": "DM_SITUACAO_INSCRICAO",
    "readme.txt": None,
    "fies/": None,
    "fies/2021/a.csv": "FIES",
    "dimensoes/dm_turno_1.csv": "DM_TURNO",
    "dimensoes/dm_turno_2.csv": "DM_TURNO",
    "iot/pings_1.csv": "IOT",
}


def listing(spark, rows):
    return spark.createDataFrame(
        rows, "object_key string, listed_at timestamp_ntz, poll_id bigint, size_bytes bigint, etag string"
    )


def t(minute):
    return datetime(2024, 1, 1, 0, minute)


def test_routes(spark):
    rows = [(k, t(1), 1, 10, "e" + str(i)) for i, k in enumerate(ROUTES)]
    got = {r.object_key: r.target for r in files_route(listing(spark, rows)).collect()}
    assert got == ROUTES


def test_winner_is_latest_poll_then_smallest_key(spark):
    rows = [
        ("dimensoes/dm_turno_1.csv", t(1), 1, 5, "a"),
        ("dimensoes/dm_turno_2.csv", t(1), 1, 5, "b"),
        ("dimensoes/dm_turno_1.csv", t(9), 9, 6, "c"),  # changed later: does not move it
        ("dimensoes/dm_estado_b.csv", t(2), 2, 5, "d"),
        ("dimensoes/dm_estado_a.csv", t(3), 3, 5, "e"),
    ]
    got = {r.target: (r.object_key, r.poll_id) for r in files_snapshot_winner(listing(spark, rows)).collect()}
    assert got == {"DM_TURNO": ("dimensoes/dm_turno_1.csv", 1), "DM_ESTADO": ("dimensoes/dm_estado_a.csv", 3)}


def test_manifest_unseen_and_duplicates(spark):
    rows = [
        ("fies/a.csv", t(1), 1, 5, "x"),
        ("fies/a.csv", t(1), 1, 5, "x"),
        ("fies/a.csv", t(5), 5, 7, "y"),
        ("fies/b.csv", t(6), 6, 5, "x"),
        ("fies/", t(1), 1, 0, "m"),
        ("top.txt", t(2), 2, 3, "z"),
    ]
    lst = listing(spark, rows)
    man = {r.object_key: r for r in files_discover(lst).collect()}
    assert man["fies/a.csv"].versions == 2 and man["fies/a.csv"].latest_size == 7
    assert man["fies/"].is_marker and man["fies/"].file_name == "" and man["top.txt"].folder is None
    ledger = lst.where(F.col("listed_at") < t(3)).select("object_key")
    unseen = {r.object_key: r.first_etag for r in files_unseen(lst, ledger).collect()}
    assert unseen == {"fies/b.csv": "x"}
    dup = duplicate_content_files(lst).collect()
    assert [(r.etag, r.keys) for r in dup] == [("x", ["fies/a.csv", "fies/b.csv"])]
