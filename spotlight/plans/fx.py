"""Exchange-rate time series from landed quote payloads.

Payloads (``fx_payloads``) hold a map of currency pairs to rates. Successful payloads
are flattened to one row per quote, failed ones are quarantined, and the weekly
history takes, for every Monday of a year, the latest quote of that UTC day per
currency. Week-over-week changes are lag windows partitioned by currency; the wide
reports are pivots over an explicit currency list, so no extra pass finds the columns.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from spotlight.operators.ordering import global_positions
from spotlight.session import ensure_checkpoint_dir
from spotlight.sources import read_table

LOCAL_ZONE = "America/Argentina/Buenos_Aires"
DEFAULT_CURRENCIES = ("ARS", "BRL", "MXN", "COP", "PEN", "CLP")

WEEKLY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("week_date", T.DateType(), False),
        T.StructField("currency", T.StringType(), False),
        T.StructField("rate", T.DoubleType()),
        T.StructField("wow_change", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def utc_wall_clock(epoch_seconds: Column) -> Column:
    """Epoch seconds as UTC wall-clock time (``timestamp_ntz``), independent of the session zone."""
    return F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(
        secs=epoch_seconds.cast("decimal(18,6)")
    )


def payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fx_payloads")


def flatten_quotes(p: DataFrame, local_zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per (payload, pair) of successful payloads."""
    wall = utc_wall_clock(F.col("timestamp"))
    return (
        p.where(F.col("success") & F.col("quotes").isNotNull())
        .select("payload_id", "source", "timestamp", F.explode("quotes").alias("pair", "rate"))
        .select(
            "payload_id",
            F.substring("pair", -3, 3).alias("currency"),
            "rate",
            "source",
            "pair",
            F.timestamp_seconds("timestamp").alias("ts_utc"),
            F.convert_timezone(F.lit("UTC"), F.lit(local_zone), wall).alias("ts_local"),
            F.to_date(wall).alias("utc_date"),
        )
    )


def fx_flatten_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_quotes(payloads(spark, base_dir)).drop("utc_date")


def rejects(p: DataFrame) -> DataFrame:
    return p.where(~F.col("success") | F.col("quotes").isNull()).select(
        "payload_id", "received_at", F.col("error.code").alias("error_code"), F.col("error.info").alias("error_info")
    )


def fx_payload_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejects(payloads(spark, base_dir))


def mondays(spark: SparkSession, year: int, cutoff: dt.date | None = None) -> DataFrame:
    """Every Monday from January 1 of ``year`` up to min(cutoff, December 31)."""
    end = min(cutoff or dt.date(year, 12, 31), dt.date(year, 12, 31))
    first = F.next_day(F.lit(dt.date(year, 1, 1)) - F.expr("INTERVAL 1 DAY"), "Mon")
    return spark.range(1).select(
        F.explode(F.sequence(first, F.lit(end), F.expr("INTERVAL 7 DAYS"))).alias("week_date")
    ).where(F.col("week_date") <= F.lit(end))


def weekly_history(quotes: DataFrame, weeks: DataFrame, currencies: Sequence[str] = DEFAULT_CURRENCIES) -> DataFrame:
    """Per Monday and currency, the quote with the latest time on that UTC day (ties: smaller payload)."""
    q = quotes.where(F.col("currency").isin(*currencies))
    latest = F.max_by(
        F.struct("pair", "rate", "ts_utc", "ts_local"), F.struct(F.col("ts_utc"), -F.col("payload_id"))
    )
    return (
        q.join(F.broadcast(weeks), q.utc_date == weeks.week_date)
        .groupBy("week_date", "currency")
        .agg(latest.alias("q"))
        .select("week_date", "currency", "q.pair", "q.rate", "q.ts_utc", "q.ts_local")
    )


def fx_weekly_history(
    spark: SparkSession, base_dir: str, year: int = 2025, cutoff: dt.date | None = None,
    currencies: Sequence[str] = DEFAULT_CURRENCIES,
) -> DataFrame:
    quotes = flatten_quotes(payloads(spark, base_dir))
    return weekly_history(quotes, mondays(spark, year, cutoff), currencies)


def week_over_week(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("currency").orderBy("week_date")
    prev = F.lag("rate").over(w)
    usable = prev.isNotNull() & (prev != 0)
    return history.select(
        "week_date",
        "currency",
        "rate",
        F.when(usable, F.col("rate") / prev - 1).alias("wow_change"),
        F.when(usable, F.col("rate") - prev).alias("delta"),
    )


def fx_week_over_week(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    return week_over_week(fx_weekly_history(spark, base_dir, year))


def _wide(df: DataFrame, value: Column, currencies: Sequence[str]) -> DataFrame:
    wide = df.groupBy("week_date").pivot("currency", list(currencies)).agg(F.first(value, ignorenulls=True))
    return wide.select("week_date", *[F.col(c).cast("double").alias(c) for c in currencies])


def fx_wide_rates(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    h = fx_weekly_history(spark, base_dir, year).where(F.col("rate").isNotNull())
    return _wide(h, F.col("rate"), DEFAULT_CURRENCIES)


def fx_wide_pct(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    return _wide(fx_week_over_week(spark, base_dir, year), F.bround(F.col("wow_change") * 100, 3), DEFAULT_CURRENCIES)


# ---------------------------------------------------------------- weekly table load


class LoadRejected(ValueError):
    pass


def _table_exists(spark: SparkSession, path: str) -> bool:
    """True if the folder holds data files; clusters need not write success markers."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "part-*")
    found = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(files)
    return found is not None and len(found) > 0


def load_weekly_table(rows: DataFrame, table_path: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Append the (week_date, currency) pairs the table lacks; return the table after the run.

    The table is created from its declared schema when absent. Rows with a null key are
    rejected and a repeated key fails the load before anything is written. New rows get
    ``row_id`` = previous maximum + their position by (week_date, currency). A rerun, or a
    run after a stop, finds the rows already appended and appends nothing twice.
    """
    spark = rows.sparkSession
    if not _table_exists(spark, table_path):
        spark.createDataFrame([], WEEKLY_TABLE_SCHEMA).write.mode("overwrite").parquet(table_path)
    existing = spark.read.schema(WEEKLY_TABLE_SCHEMA).parquet(table_path)
    valid = rows.where(F.col("week_date").isNotNull() & F.col("currency").isNotNull())
    dup = valid.groupBy("week_date", "currency").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise LoadRejected(f"repeated key in load: {dup[0].week_date} {dup[0].currency}")
    new = valid.join(existing.select("week_date", "currency"), ["week_date", "currency"], "left_anti")
    if new.limit(1).count() == 0:
        return existing
    top = existing.agg(F.coalesce(F.max("row_id"), F.lit(0)).alias("m")).first().m
    loaded_at = run_ts or dt.datetime.now(dt.timezone.utc)
    positioned = global_positions(new, ["week_date", "currency"], "_pos")
    out = positioned.select(
        (F.col("_pos") + F.lit(int(top))).cast("bigint").alias("row_id"),
        "week_date", "currency", "rate", "wow_change", "delta",
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )
    out.write.mode("append").parquet(table_path)
    return spark.read.schema(WEEKLY_TABLE_SCHEMA).parquet(table_path)


def fx_history_table_load(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the week-over-week rows into the weekly table (by default one per input folder,
    kept below the session's checkpoint folder) and return the table."""
    if table_path is None:
        tag = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:16]
        root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
        table_path = os.path.join(root, "fx_weekly_table", tag)
    return load_weekly_table(fx_week_over_week(spark, base_dir), table_path)
