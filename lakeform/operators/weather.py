"""Hourly weather-station analytics over the conformed ``INMET_SP`` table.

Readings are keyed by station (fourth '_'-separated field of the landing key),
day and hour; when an hour repeats, the row with the greatest line number
counts. De-duplication is a grouped max over a struct, a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeform.functions.parsing import measure, reading_day, reading_hour

# Conformed measure columns (3rd to 17th).
MEASURES = [
    "PRECIPTACAO_TOTAL", "PRESSAO_ATMOSFERICA_NIVEL_ESTACAO", "PRESSAO_ATMOSFERICA_MAX",
    "PRESSAO_ATMOSFERICA_MIN", "RADIACAO_GLOBAL", "TEMPERATURA_PONTO_ORVALHO", "TEMPERATURA_MAX",
    "TEMPERATURA_MIN", "TEMPERATURA_ORVALHO_MAX", "UMIDADE_RELATIVA_MAX", "UMIDADE_RELATIVA_MIN",
    "UMIDADE_RELATIVA_AR", "VENTO_DIRECAO_HORARIA", "VENTO_REJADA_MAXIMA", "VELOCIDADE_VENTO",
]


def readings(weather: DataFrame, measures: list[str]) -> DataFrame:
    """Typed readings: station, day, hour, line_no and the measures as doubles."""
    return weather.select(
        F.get(F.split(F.col("source_key"), "_"), F.lit(3)).alias("station"),
        reading_day(F.col("DATA")).alias("day"),
        reading_hour(F.col("HORA_UTC")).alias("hour"),
        "line_no",
        *[measure(F.col(m)).alias(m) for m in measures],
    ).where(F.col("day").isNotNull() & F.col("hour").isNotNull())


def hourly(weather: DataFrame, *measures: str) -> DataFrame:
    """One reading per station, day and hour (greatest line number), with the row count; only ``measures`` are read."""
    r = readings(weather, list(measures))
    best = F.max(F.struct("line_no", *measures)).alias("r")
    g = r.groupBy("station", "day", "hour").agg(best, F.count("*").alias("rows"))
    return g.select(
        "station", "day", "hour", "rows",
        *[F.col(f"r.{m}").alias(m) for m in measures],
    )


def _hour_ts():
    """Clock hour of a reading as a UTC instant, whatever the session time zone."""
    days = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")).cast("long")
    return F.timestamp_seconds(days * 86400 + F.col("hour") * 3600)


def weather_daily_summary(weather: DataFrame) -> DataFrame:
    h = hourly(weather, "PRECIPTACAO_TOTAL", "TEMPERATURA_MAX", "TEMPERATURA_MIN", "UMIDADE_RELATIVA_AR")
    return h.groupBy("station", "day").agg(
        F.count("*").cast("int").alias("hours"),
        F.sum("PRECIPTACAO_TOTAL").alias("rain_mm"),
        F.max("TEMPERATURA_MAX").alias("temp_max"),
        F.min("TEMPERATURA_MIN").alias("temp_min"),
        F.avg("UMIDADE_RELATIVA_AR").alias("humidity_mean"),
    )


def weather_missing_hours(weather: DataFrame) -> DataFrame:
    h = hourly(weather, *MEASURES)
    empty = F.lit(True)
    for m in MEASURES:
        empty = empty & F.col(m).isNull()
    per_day = h.groupBy("station", "day").agg(
        F.count("*").alias("hours"),
        F.count(F.when(empty, 1)).alias("empty_hours"),
        F.sum(F.col("rows") - 1).alias("repeated_rows"),
    )
    span = h.groupBy("station").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    days = span.select("station", F.explode(F.sequence("d0", "d1")).alias("day"))
    out = days.join(per_day, ["station", "day"], "left")
    return out.select(
        "station", "day",
        (F.lit(24) - F.coalesce("hours", F.lit(0))).cast("int").alias("absent_hours"),
        F.coalesce("empty_hours", F.lit(0)).cast("int").alias("empty_hours"),
        F.coalesce("repeated_rows", F.lit(0)).cast("int").alias("repeated_rows"),
    )


def weather_rolling_precip_24h(weather: DataFrame) -> DataFrame:
    """Rolling 24-hour rain per station at each reported hour.

    Windows run per (station, day): each day's rows are joined by a copy of
    the previous day's rows as context (the 24 hours ending at any hour of a
    day lie within that day and the one before), so a station with years of
    readings never becomes one task.
    """
    h = hourly(weather, "PRECIPTACAO_TOTAL").withColumn("hour_ts", _hour_ts()).select("station", "day", "hour_ts", "PRECIPTACAO_TOTAL")
    own = h.withColumn("frame_day", F.col("day")).withColumn("own", F.lit(True))
    context = h.withColumn("frame_day", F.date_add(F.col("day"), 1)).withColumn("own", F.lit(False))
    secs = F.unix_seconds(F.col("hour_ts"))
    w = Window.partitionBy("station", "frame_day").orderBy(secs).rangeBetween(-23 * 3600, 0)
    framed = own.unionByName(context).select(
        "station", "hour_ts", "own",
        F.col("PRECIPTACAO_TOTAL").alias("rain_mm"),
        F.sum("PRECIPTACAO_TOTAL").over(w).alias("rain_24h"),
        F.count("PRECIPTACAO_TOTAL").over(w).cast("int").alias("hours_in_window"),
    )
    return framed.where(F.col("own")).drop("own")


def weather_temperature_anomalies(weather: DataFrame, z_limit: float = 3.0) -> DataFrame:
    h = hourly(weather, "TEMPERATURA_MAX").withColumn("hour_ts", _hour_ts()).where(F.col("TEMPERATURA_MAX").isNotNull())
    w = Window.partitionBy("station", F.trunc("day", "month"))
    t = F.col("TEMPERATURA_MAX")
    stats = h.select(
        "station", "hour_ts", t.alias("t"),
        F.avg(t).over(w).alias("mean"),
        F.stddev_pop(t).over(w).alias("std"),
    )
    return stats.where((F.col("std") > 0) & (F.abs(F.col("t") - F.col("mean")) > z_limit * F.col("std"))).select(
        "station", "hour_ts", "t", "mean", "std", ((F.col("t") - F.col("mean")) / F.col("std")).alias("z")
    )


#: Measures that change slowly enough to be interpolated between hours.
INTERPOLATED = {"temp_max": "TEMPERATURA_MAX", "humidity": "UMIDADE_RELATIVA_AR", "pressure": "PRESSAO_ATMOSFERICA_NIVEL_ESTACAO"}
#: Hours that are ordered together when neighbours are sought.
STRETCH = 30 * 24


def weather_hourly_filled(weather: DataFrame, measures: dict[str, str] = INTERPOLATED) -> DataFrame:
    """A row for every hour of a station from its first to its last, with missing measures interpolated.

    A missing value lies on the line between the nearest reported values
    before and after it, however far they are; without one of them it stays
    NULL. If an hour repeats, the greatest source key counts, then the greatest
    line. ``filled`` counts the interpolated measures of a row.

    Neighbours are sought within stretches of 30 days, and across them in one
    row for each stretch, so decades of a station's hours never meet in a task.
    """
    names = list(measures)
    station = F.get(F.split(F.col("source_key"), "_"), F.lit(3))
    at = F.datediff(reading_day(F.col("DATA")), F.lit("1970-01-01").cast("date")).cast("long") * 24 + reading_hour(F.col("HORA_UTC"))
    rows = weather.where(reading_hour(F.col("HORA_UTC")) < 24).select(
        station.alias("station"), at.alias("at"), F.struct("source_key", "line_no", *[measure(F.col(m)).alias(n) for n, m in measures.items()]).alias("row")
    ).where((F.col("station") != "") & F.col("at").isNotNull())
    hours = rows.groupBy("station", "at").agg(F.max("row").alias("row")).select("station", "at", *[F.col(f"row.{n}").alias(n) for n in names])
    span = hours.groupBy("station").agg(F.min("at").alias("lo"), F.max("at").alias("hi"))
    stretches = span.select("*", F.explode(F.sequence(F.floor(F.col("lo") / STRETCH), F.floor(F.col("hi") / STRETCH))).alias("stretch"))
    first, last = F.greatest("lo", F.col("stretch") * STRETCH), F.least("hi", F.col("stretch") * STRETCH + STRETCH - 1)
    every = stretches.select("station", "stretch", F.explode(F.sequence(first, last)).alias("at")).join(hours, ["station", "at"], "left")
    # An explicit number, since hours compress so well that years of them would be put into one task by their size.
    every = every.repartition(int(weather.sparkSession.conf.get("spark.sql.shuffle.partitions")), "station", "stretch")

    def known(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct("at", F.col(name).alias("value")))

    # Both ways the frame only grows, so each hour is looked at once.
    inside = Window.partitionBy("station", "stretch")
    upto, back = [inside.orderBy(way).rowsBetween(Window.unboundedPreceding, 0) for way in (F.asc("at"), F.desc("at"))]
    near = every.select(
        "*", *[F.last(known(n), True).over(upto).alias(f"{n}_before") for n in names], *[F.last(known(n), True).over(back).alias(f"{n}_after") for n in names]
    )
    ends = every.groupBy("station", "stretch").agg(*[F.max(known(n)).alias(f"{n}_last") for n in names], *[F.min(known(n)).alias(f"{n}_first") for n in names])
    across = Window.partitionBy("station").orderBy("stretch")
    earlier, later = across.rowsBetween(Window.unboundedPreceding, -1), across.rowsBetween(1, Window.unboundedFollowing)
    carried = ends.select(
        "station", "stretch", *[F.last(f"{n}_last", True).over(earlier).alias(f"{n}_earlier") for n in names], *[F.first(f"{n}_first", True).over(later).alias(f"{n}_later") for n in names]
    )

    def between(name: str) -> Column:
        a, b = F.coalesce(f"{name}_before", f"{name}_earlier"), F.coalesce(f"{name}_after", f"{name}_later")
        share = (F.col("at") - a["at"]) / (b["at"] - a["at"])
        return F.when(F.col(name).isNull(), a["value"] + (b["value"] - a["value"]) * share)

    out = near.join(carried, ["station", "stretch"]).select("station", "at", *names, *[between(n).alias(f"{n}_between") for n in names])
    filled = sum((F.col(f"{n}_between").isNotNull().cast("int") for n in names), F.lit(0))
    return out.select(
        "station", F.timestamp_seconds(F.col("at") * 3600).alias("hour_ts"), *[F.coalesce(n, f"{n}_between").alias(n) for n in names], filled.alias("filled")
    )
