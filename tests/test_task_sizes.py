"""Work stays spread over tasks where compressed sizes say little about rows, on invented tables."""

from pyspark.sql import functions as F
from lakeform.operators.weather import weather_hourly_filled


def test_hours_of_years_are_not_filled_in_one_task(spark):
    hours = spark.range(2 * 20_000)
    at = F.timestamp_seconds(F.lit(1_577_836_800) + F.floor(F.col("id") / 2) * 3600)
    reported = F.when(F.col("id") % 5 < 3, F.lit("20,5"))
    weather = hours.select(
        F.concat(F.lit("inmet/INMET_SE_SP_A70"), F.col("id") % 2, F.lit("_X.CSV")).alias("source_key"), F.col("id").alias("line_no"),
        F.date_format(at, "yyyy/MM/dd").alias("DATA"), F.date_format(at, "HHmm 'UTC'").alias("HORA_UTC"),
        *[reported.alias(n) for n in ("TEMPERATURA_MAX", "UMIDADE_RELATIVA_AR", "PRESSAO_ATMOSFERICA_NIVEL_ESTACAO")],
    )
    sizes = [r["count"] for r in weather_hourly_filled(weather).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 20_000
