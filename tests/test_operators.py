"""Operators against brute-force versions on small rows made up for the test."""

import math
from datetime import datetime

import numpy as np

from lakeform.operators.conformance import merge_latest

PING_SCHEMA = "source_key string, line_no bigint, person_id string, time string, lat string, lon string, battery string, current_station string"

# Invented pings: padding, mixed time formats, a retransmission, a failed fix and junk.
PINGS = [
    ("iot/a.csv", 2, " d1 ", "2023-03-01 10:00:00", "-23.5", "-46.6", "80%", " estação a "),
    ("iot/a.csv", 3, "d1", "2023-03-01T10:20:00Z", "-23.6", "-46.6", "14", "ESTAÇÃO A"),
    ("iot/a.csv", 4, "d1", "2023-03-01T10:20:00Z", "-23.6", "-46.6", "14", "ESTAÇÃO A"),
    ("iot/a.csv", 5, "d1", "1677668400000", "0.0", "-46.6", "-1", "Estação B"),
    ("iot/b.csv", 2, "d1", "2023-03-01 11:30:00", "-23.7", "-46.7", "10", "ESTAÇÃO B"),
    ("iot/b.csv", 3, "d1", "2023-03-02 00:10:00", "-23.8", "-46.7", "9", ""),
    ("iot/b.csv", 4, "d2", "2023-03-01 10:00:00", "-23.5", "-46.6", "5", "ESTAÇÃO A"),
    ("iot/b.csv", 5, "d2", "not a time", "-23.5", "-46.6", "5", "ESTAÇÃO A"),
    ("iot/b.csv", 6, None, "2023-03-01 10:00:00", "-23.5", "-46.6", "5", "ESTAÇÃO A"),
    ("iot/b.csv", 7, "d2", "2023-03-01 10:31:00", "-23.5", "-46.5", "20", "ESTAÇÃO B"),
]


def ts(*a):
    return datetime(*a)


def haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def test_merge_latest_is_batch_and_order_independent(spark):
    rows = [
        (2020, 1, 7, "k/a", 2, "x"), (2020, 1, 7, "k/b", 9, "y"), (2020, 1, 7, "k/b", 3, "z"),
        (2021, 2, 8, "k/a", 5, "w"), (None, 1, 9, "k/a", 6, "n"),
    ]
    schema = "A bigint, S bigint, I bigint, source_key string, line_no bigint, v string"
    keys, order = ["A", "S", "I"], ["source_key", "line_no"]
    whole = merge_latest(None, spark.createDataFrame(rows, schema), keys, order)
    first = merge_latest(None, spark.createDataFrame(rows[2:], schema), keys, order)
    both = merge_latest(first, spark.createDataFrame(rows[:2], schema), keys, order)
    a = sorted(whole.collect(), key=str)
    assert a == sorted(both.collect(), key=str)
    assert [(r.A, r.source_key, r.line_no, r.v, r.versions) for r in a] == [(2020, "k/b", 9, "y", 3), (2021, "k/a", 5, "w", 1)]


def test_calibration_recovers_known_item_parameters(spark):
    import math

    import numpy as np

    from lakeform.operators.exams import AREAS, irt_item_calibration

    # Simulated answers: 5,000 candidates and 40 items that follow a two-parameter normal-ogive model.
    rng = np.random.default_rng(1)
    a, b = np.tile([0.6, 1.0], 20), np.linspace(-1.5, 1.5, 40)
    phi = np.vectorize(lambda v: 0.5 * (1 + math.erf(v / math.sqrt(2))))
    right = rng.random((5000, 40)) < phi(a * (rng.standard_normal((5000, 1)) - b))
    names = [c for fields in AREAS.values() for c in fields]
    _, booklet, _, answers, key = AREAS["MT"]
    rows = [tuple({booklet: "7", answers: "".join("A" if x else "B" for x in r), key: "A" * 40}.get(c) for c in names) + (None,) for r in right]
    exams = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names) + ", COD_LINGUAGEM_PROVA string")
    items = spark.createDataFrame(
        [("MT", "7", str(i + 1), None, str(100 + i), str(a[i]), str(b[i]), "0") for i in range(40)],
        "SG_AREA string, COD_PROVA string, COD_POSICAO string, COD_TIPO_LINGUA string, COD_ITEM string,"
        " NUM_PARAMETRO_A string, NUM_PARAMETRO_B string, NUM_PARAMETRO_C string",
    )
    got = irt_item_calibration(exams, items).collect()
    assert len(got) == 40
    for r in got:
        assert abs(r.a_est - r.bank_a) <= 0.25 * r.bank_a
        assert abs(r.b_est - r.bank_b) <= 0.3


def test_weather_reports_read_only_their_measures(spark):
    from lakeform.operators import weather

    # Invented readings: one hour delivered twice, one missing value, one file whose name has no station.
    columns = ["source_key", "line_no", "DATA", "HORA_UTC", *weather.MEASURES]
    rain, high, low, humid = (weather.MEASURES.index(m) for m in ("PRECIPTACAO_TOTAL", "TEMPERATURA_MAX", "TEMPERATURA_MIN", "UMIDADE_RELATIVA_AR"))

    def row(key, line, hour, **values):
        m = [None] * len(weather.MEASURES)
        for at, v in ((rain, values.get("r")), (high, values.get("h")), (low, values.get("l")), (humid, values.get("u"))):
            m[at] = v
        return (key, line, "2020/01/02", hour, *m)

    key = "INMET_SE_SP_A701_X.CSV"
    table = spark.createDataFrame(
        [row(key, 1, "0000 UTC", r="1,5", h="20", l="10", u="50"), row(key, 2, "0000 UTC", r="2,5", h="21", l="11", u="60"),
         row(key, 3, "0100 UTC", r="-9999", h="25", l="9", u="80"), row("odd.csv", 1, "0000 UTC", r="1")],
        "source_key string, line_no bigint, " + ", ".join(f"{c} string" for c in columns[2:]),
    )
    got = {r.station: tuple(r)[2:] for r in weather.weather_daily_summary(table).collect()}
    assert got == {"A701": (2, 2.5, 25.0, 9.0, 70.0), None: (1, 1.0, None, None, None)}
