"""Lenient casts and text repair, on values made up for the test."""

import pytest
from pyspark.sql import functions as F

from lakeform.functions.columns import (
    comma_double,
    decimal_point,
    lenient_double,
    lenient_integer,
    plain_name,
    sentinel_integer,
    trimmed,
)

INTEGER_CASES = [
    (" 42 ", 42, 42), ("+7", 7, 7), ("007", 7, 7), ("3.7", 3, 3), ("-3.7", -3, -3), (".5", 0, 0),
    ("5.", 5, 5), (".", 0, 0), ("1e3", None, None), ("3,7", None, None), ("1.234,56", None, None),
    ("1_000", None, None), ("2147483648", 2147483648, None), ("9223372036854775808", None, None),
    ("", None, None), ("-", None, None), ("SC", None, None), ("\t12\t", 12, 12), (None, None, None),
    ("2019.0", 2019, 2019), ("n/d", None, None), ("+", None, None), ("1 2", None, None),
]


@pytest.mark.parametrize("text,as_bigint,as_int", INTEGER_CASES)
def test_lenient_integer(spark, text, as_bigint, as_int):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(lenient_integer(F.col("v"), "bigint").alias("b"), lenient_integer(F.col("v"), "int").alias("i")).first()
    assert row.b == as_bigint
    assert row.i == as_int


def test_lenient_integer_ignores_ansi_setting(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in INTEGER_CASES], "v string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        got = [r.b for r in df.select(lenient_integer(F.col("v")).alias("b")).collect()]
        assert got == [b for _, b, _ in INTEGER_CASES]
    spark.conf.set("spark.sql.ansi.enabled", "true")


DOUBLE_CASES = [
    (" 42 ", 42.0, 42.0), ("3.7", 3.7, 3.7), (".5", 0.5, 0.5), ("5.", 5.0, 5.0), (".", None, None),
    ("1e3", 1000.0, 1000.0), ("3,7", None, 3.7), ("1.234,56", None, None), ("1_000", None, None),
    ("9223372036854775808", 9.223372036854776e18, 9.223372036854776e18), ("", None, None),
    ("-", None, None), ("SC", None, None), ("NaN", None, None), ("Infinity", None, None), ("1d", None, None),
    (None, None, None), (" 23,4 ", None, 23.4),
]


@pytest.mark.parametrize("text,dot,comma", DOUBLE_CASES)
def test_doubles(spark, text, dot, comma):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(lenient_double(F.col("v")).alias("d"), comma_double(F.col("v")).alias("c")).first()
    assert row.d == dot
    assert row.c == comma


def test_text_repair(spark):
    rows = [("  a b ",), ("  ",), ("\ta ",), (" 23,4 ",), (",2",), ("1,2,3",), ("-9999",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(trimmed(F.col("v")).alias("t"), decimal_point(F.col("v")).alias("p")).collect()
    assert [r.t for r in got] == ["a b", "", "\ta ", "23,4", ",2", "1,2,3", "-9999", None]
    assert [r.p for r in got] == ["a b", "", "\ta ", "23.4", ".2", "1.2.3", "-9999", None]


def test_sentinel(spark):
    df = spark.createDataFrame([("4",), ("SC",), ("SC4",), ("1SC2",), ("sc4",), (None,)], "v string")
    assert [r.s for r in df.select(sentinel_integer(F.col("v")).alias("s")).collect()] == [4, None, 4, 12, None, None]


def test_plain_name():
    assert plain_name("Nº de Concluintes") == "no_de_concluintes"
    assert plain_name("Cod.Microrregião") == "cod_microrregiao"
    assert plain_name("RADIACAO GLOBAL (Kj/m²)") == "radiacao_global_kj_m2"
    assert plain_name("UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)") == "umidade_rel_max_na_hora_ant_aut"
