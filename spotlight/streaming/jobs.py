"""Streaming jobs: the feed, the brand mapping, FX quotes and report rows as they land.

Each job reads its table as a file stream, handles every micro-batch with
``foreachBatch`` and keeps its progress in two places: Spark's streaming checkpoint
(which files each batch read) and a :class:`~spotlight.streaming.incremental.PartialLog`
(what each batch produced). Results merge the log with the same reductions the batch
jobs use, so after all rows have arrived the streamed result equals the batch result,
whatever the batch split, arrival order or restarts. Late rows are merged into their
own keys and groups; nothing is dropped by a watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotlight.functions import text as Tx
from spotlight.plans import brands, feed, fx, reports
from spotlight.session import cut_lineage
from spotlight.sources import SCHEMAS, read_table
from spotlight.streaming.incremental import PartialLog, read_stream, run_available, state_root


# ---------------------------------------------------------------- FX quotes

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("q", T.StructType([
            T.StructField("rate", T.DoubleType()),
            T.StructField("ts_utc", T.TimestampType()),
            T.StructField("payload_id", T.LongType()),
        ])),
    ]
)


def _latest_quote(df: DataFrame, col: str) -> DataFrame:
    q = F.col(col)
    return df.groupBy("currency").agg(
        F.max_by(q, F.struct(q.getField("ts_utc"), -q.getField("payload_id"))).alias("q")
    )


def latest_rates_stream(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the payloads and return the latest quote per currency so far."""
    log = PartialLog(os.path.join(root, "latest"), QUOTE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        quotes = fx.flatten_quotes(batch).select("currency", F.struct("rate", "ts_utc", "payload_id").alias("q"))
        log.write(_latest_quote(quotes, "q"), batch_id)

    stream = read_stream(spark, base_dir, "fx_payloads", SCHEMAS["fx_payloads"], max_files_per_trigger)
    run_available(stream, handle, os.path.join(root, "checkpoint"))
    return _latest_quote(log.read(spark), "q").select("currency", "q.rate", "q.ts_utc", "q.payload_id")


def fx_stream_latest_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_rates_stream(spark, base_dir, state_root(spark, "fx_latest_rates", base_dir))


# ---------------------------------------------------------------- report rows

ROW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)
ERROR_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("read_error", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
    ]
)


def _latest_cells(rows: DataFrame) -> DataFrame:
    order = F.struct(F.col("file_modified"), F.to_json(F.col("cells")))
    return rows.groupBy("file_name", "row_no").agg(
        F.max_by("cells", order).alias("cells"), F.max("file_modified").alias("file_modified")
    ).select("file_name", "row_no", "file_modified", "cells")


def report_ingest_stream(spark: SparkSession, base_dir: str, root: str,
                         max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Stream landed report rows; return (weekly union so far, quarantined unreadable files)."""
    rows_log = PartialLog(os.path.join(root, "rows"), ROW_SCHEMA)
    err_log = PartialLog(os.path.join(root, "errors"), ERROR_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        week = batch.where((F.col("sheet") == reports.WEEK_SHEET) & (F.col("row_no") >= reports.FIRST_DATA_ROW))
        rows_log.write(_latest_cells(week), batch_id)
        err_log.write(reports.unreadable_reports(batch), batch_id)

    stream = read_stream(spark, base_dir, "report_rows", SCHEMAS["report_rows"], max_files_per_trigger)
    run_available(stream, handle, os.path.join(root, "checkpoint"))
    errors = reports.unreadable_reports(err_log.read(spark))
    merged = _latest_cells(rows_log.read(spark)).join(errors.select("file_name"), "file_name", "left_anti")
    titles = reports.file_names(reports.snapshots(spark, base_dir)).groupBy("file_name").agg(F.min("title").alias("title"))
    union = reports.typed_week_rows(merged).join(titles, "file_name").select(
        "title", "file_name", "row_no", "week", "screens", "gross", "admissions", "cume_admissions", "notes"
    )
    return union, errors


def report_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    union, _ = report_ingest_stream(spark, base_dir, state_root(spark, "report_ingest", base_dir))
    return union


# ---------------------------------------------------------------- brand mapping

MAPPING_COLUMNS = ("brand_key", "n", "match_scope", "match_type", "score", "master_alias", "clean_brand", "advertiser", "decision")


def cascade_stream(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed and keep the brand mapping current; return the mapping so far.

    Per batch, the collapse partials of its rows are logged; the keys the batch touched
    are re-collapsed from all logged partials and re-matched, and their new mapping rows
    are logged as an upsert by brand_key. A key is matched again only when new rows for
    it arrive, since late rows can change its first values and so its advertiser key.
    """
    indexes = brands.master_indexes(spark, base_dir)
    probe = brands.collapse_partials(brands.without_placeholders(read_table(spark, base_dir, "ad_observations").limit(0)))
    parts_log = PartialLog(os.path.join(root, "partials"), probe.schema)
    mapping_schema = brands.match_cascade(brands.collapse_finish(probe), indexes).schema
    map_log = PartialLog(os.path.join(root, "mapping"), mapping_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts_log.write(brands.collapse_partials(brands.without_placeholders(batch)), batch_id)
        mine = parts_log.read(spark, upto=batch_id)
        touched = mine.where(F.col("batch") == batch_id).select("brand_key").distinct()
        state = brands.collapse_merge(mine.drop("batch").join(touched, "brand_key", "left_semi"))
        map_log.write(brands.match_cascade(brands.collapse_finish(state), indexes), batch_id)

    stream = read_stream(spark, base_dir, "ad_observations", SCHEMAS["ad_observations"], max_files_per_trigger)
    run_available(stream, handle, os.path.join(root, "checkpoint"))
    rows = map_log.read(spark)
    cols = [c for c in mapping_schema.fieldNames() if c != "brand_key"]
    latest = rows.groupBy("brand_key").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return latest.select("brand_key", "r.*")


def brand_cascade_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = cascade_stream(spark, base_dir, state_root(spark, "brand_cascade", base_dir))
    return out.select(*MAPPING_COLUMNS)


# ---------------------------------------------------------------- daily brand counts


def daily_rows(current: DataFrame) -> DataFrame:
    """Current feed rows that count: a non-blank brand key and no placeholder brand."""
    return current.where(~Tx.is_placeholder(F.col("source_brand"))).select(
        "obs_id",
        F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("observed_at"))).alias("day"),
        Tx.company_name_key(F.col("source_brand")).alias("brand_key"),
        "spend", "spots",
    ).where(F.col("brand_key") != "")


def daily_counts(current: DataFrame) -> DataFrame:
    """Per (day, brand_key): placements, spend and spots of the current feed (batch form)."""
    return _aggregate_daily(daily_rows(current))


def _aggregate_daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "brand_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("placements"), F.sum("spend").alias("spend"),
        F.sum("spots").cast("bigint").alias("spots"),
    )


#: Delivery ids of a folder of versions.
ID_RANGE = 1_000_000

VERSIONS = (
    "obs_id bigint, version struct<l: bigint, sn: boolean, s: double, cn: boolean, c: string, r: bigint>, "
    "counts boolean, day date, brand_key string, spend double, spots bigint, id_range bigint"
)
CHANGES = "day date, brand_key string, placements bigint, spend double, spend_n bigint, spots bigint, spots_n bigint"


def _latest_deliveries(rows: DataFrame) -> DataFrame:
    """The latest version of each delivery, with its place in the version order and what it counts for."""
    row = F.struct("source_brand", "observed_at", "spend", F.col("spots").cast("bigint").alias("spots"))
    versions = rows.select("obs_id", feed.version_order().alias("version"), row.alias("row"))
    latest = versions.groupBy("obs_id").agg(F.min("version").alias("version"), F.min_by("row", "version").alias("row"))
    key = Tx.company_name_key(F.col("row.source_brand"))
    return latest.select(
        "obs_id", "version", (~Tx.is_placeholder(F.col("row.source_brand")) & (key != "")).alias("counts"),
        reports.utc_date(F.col("row.observed_at")).alias("day"), key.alias("brand_key"), "row.spend", "row.spots",
        F.floor(F.col("obs_id") / ID_RANGE).cast("bigint").alias("id_range"),
    )


def _signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What replaced and new versions take from and add to each day and brand."""
    signed = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1))).where("counts")
    total = lambda c: F.coalesce(F.sum(F.col(c) * F.col("sign")), F.lit(0)).alias(c)
    held = lambda c: F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("sign"))), F.lit(0)).alias(f"{c}_n")
    return signed.groupBy("day", "brand_key").agg(
        F.sum("sign").alias("placements"), total("spend"), held("spend"), total("spots"), held("spots")
    )


def daily_counts_stream(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed; counts per (day, brand_key) of the latest version of each delivery.

    Versions lie in folders by range of delivery id. A batch reads the ranges it touches, keeps
    the deliveries whose latest version it changes, and logs these versions and the signed
    changes they make to the counts. A batch that runs again rewrites its own folders only.
    """
    versions = PartialLog(os.path.join(root, "versions"), T.StructType.fromDDL(VERSIONS))
    changes = PartialLog(os.path.join(root, "changes"), T.StructType.fromDDL(CHANGES))

    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = cut_lineage(_latest_deliveries(feed.valid_rows(batch)))
        ranges = [r.id_range for r in mine.select("id_range").distinct().collect()]
        known = versions.read(spark, upto=batch_id - 1).drop("batch").where(F.col("id_range").isin(ranges))
        earlier = known.join(mine.select("obs_id"), "obs_id", "left_semi").groupBy("obs_id").agg(
            F.min_by(F.struct(*[c for c in known.columns if c != "obs_id"]), "version").alias("old")
        )
        both = mine.join(earlier, "obs_id", "left").where(F.col("old").isNull() | (F.col("version") < F.col("old.version")))
        newer = cut_lineage(both)
        versions.write(newer.drop("old"), batch_id, by=["id_range"])
        replaced = newer.where(F.col("old").isNotNull()).select("obs_id", "old.*")
        changes.write(_signed_changes(replaced, newer.drop("old")), batch_id)

    stream = read_stream(spark, base_dir, "ad_observations", SCHEMAS["ad_observations"], max_files_per_trigger)
    run_available(stream, handle, os.path.join(root, "checkpoint"))
    names = [f.name for f in changes.schema if f.name not in ("day", "brand_key")]
    sums = changes.read(spark).groupBy("day", "brand_key").agg(*(F.sum(c).alias(c) for c in names))
    return sums.where(F.col("placements") > 0).select(
        "day", "brand_key", "placements",
        F.when(F.col("spend_n") > 0, F.col("spend")).alias("spend"),
        F.when(F.col("spots_n") > 0, F.col("spots")).alias("spots"),
    )


def brand_daily_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily placements, spend and spots per brand key, kept current as the feed streams in."""
    return daily_counts_stream(spark, base_dir, state_root(spark, "brand_daily_versions", base_dir))
