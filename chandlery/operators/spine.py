"""Number series and date spines for finding gaps in other tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chandlery.functions.time import add_periods, periods_between, utc_literal


def generate_series(spark: SparkSession, length: int) -> DataFrame:
    """Generate the integers 1 to ``length`` as ``generated_number``."""
    if length <= 0:
        raise ValueError(f"a series needs a positive length, not {length}")
    return spark.range(1, length + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession, period: str, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Generate one numbered row per period as ``date_<period>``, excluding the period of ``end``."""
    start_time = utc_literal(start)
    period_count = periods_between(period, start_time, utc_literal(end))
    (length,) = spark.range(1, numPartitions=1).select(period_count).first()
    period_start = add_periods(period, col("generated_number") - 1, start_time).alias(
        f"date_{period}"
    )
    return generate_series(spark, length).select(period_start, "generated_number")
