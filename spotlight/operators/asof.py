"""As-of lookup by day: the last value known on a date, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(days: DataFrame, known: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each distinct (``by``, day) of ``days`` the ``value`` of the latest day up to it.

    ``known`` has ``by``, day and value, one row per day, value not null. Both sides go into one
    sorted run in which the last value is carried forward. They hold a row per calendar day and
    key at most, so a run stays small however many rows the days were taken from.
    """
    asked = days.select(*by, "day").where(F.col("day").isNotNull()).distinct()
    value = known.schema["value"].dataType
    both = known.select(*by, "day", "value", F.lit(False).alias("_asked")).unionByName(
        asked.select(*by, "day", F.lit(None).cast(value).alias("value"), F.lit(True).alias("_asked"))
    )
    # On the same day the known value comes first.
    run = Window.partitionBy(*by).orderBy("day", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("value", F.last("value", ignorenulls=True).over(run)).where("_asked").drop("_asked")
