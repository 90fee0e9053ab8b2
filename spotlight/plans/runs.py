"""Scheduled runs: the jobs above composed with their writes.

Each ``run_*`` reads the input tables, computes the results once and writes them to the
given output folder, in the form a data team schedules: mapping tables overwritten,
logs appended, quarantines kept beside the results, resumable stages saved as they
finish. Every function returns the paths it wrote.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.functions import text as T
from spotlight.plans import attribution, brands, enrichment, feed, reports, titles
from spotlight.plans.fx import flatten_quotes, payloads, rejects
from spotlight.sources import SCHEMAS, read_table
from spotlight.sources.conform import column_report, conform_all


def _write(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def run_brand_resolution(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Cascade mapping, the placeholder rows it leaves out, the master with new aliases,
    and the assistant input table (review pool with cluster labels)."""
    paths = {}
    paths["mapping"] = _write(brands.brand_match_cascade(spark, base_dir), os.path.join(out_dir, "brand_mapping"))
    mapping = spark.read.parquet(paths["mapping"])
    paths["excluded"] = _write(brands.excluded_placeholder_rows(spark, base_dir), os.path.join(out_dir, "excluded_rows"))
    paths["master"] = _write(brands.add_new_aliases(mapping, brands.master(spark, base_dir)),
                             os.path.join(out_dir, "brand_master_updated"))
    pool = brands.review_pool(mapping, brands.feed(spark, base_dir))
    paths["pool"] = _write(pool, os.path.join(out_dir, "review_pool"))
    pool = spark.read.parquet(paths["pool"])
    clusters = brands.greedy_clusters(brands.pool_nodes(pool))
    labels = brands.cluster_labels(clusters)
    assistant_input = (
        pool.join(clusters.select("key", "leader"), "key")
        .join(labels, "leader")
        .select("source_advertiser", "source_brand", "key", F.col("leader").alias("cluster_leader"), "label", "suggestion")
        .distinct()
    )
    paths["assistant_input"] = _write(assistant_input, os.path.join(out_dir, "assistant_input"))
    return paths


def run_single_field(spark: SparkSession, base_dir: str, out_dir: str, learn_mode: str = "fuzzy") -> dict[str, str]:
    """Single-field mapping and the master learned from it."""
    paths = {"mapping": _write(brands.brand_match_single_field(spark, base_dir), os.path.join(out_dir, "single_field_mapping"))}
    mapping = spark.read.parquet(paths["mapping"])
    paths["master"] = _write(brands.learn_into_master(mapping, brands.master(spark, base_dir), learn_mode),
                             os.path.join(out_dir, "brand_master_learned"))
    return paths


def run_answer_learning(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The master with the assistant's confident answers, as a table for the next resolution run."""
    return {"master": _write(enrichment.brand_master_learn_answers(spark, base_dir), os.path.join(out_dir, "brand_master_answered"))}


def run_feed_upsert(spark: SparkSession, base_dir: str, table_path: str, quarantine_path: str) -> dict[str, str]:
    """Merge the landed deliveries into the current feed table by obs_id.

    Rows are read with the declared schema; rows with a null delivery id or timestamp go
    to the quarantine. The merged table is written to a new version folder and the
    ``_current`` pointer file is replaced last, so a stop before that leaves the table as
    it was, and a rerun merges the same rows into the same result.
    """
    rows = read_table(spark, base_dir, "ad_observations")
    _write(feed.quarantined_rows(rows), quarantine_path)
    current_version = _current_version(spark, table_path)
    deliveries = feed.valid_rows(rows)
    if current_version is not None:
        merged = feed.merge_into(spark.read.parquet(os.path.join(table_path, current_version)), deliveries)
    else:
        merged = feed.latest_versions(deliveries)
    version = f"v={dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    _write(merged, os.path.join(table_path, version))
    # Appended, so that a stop at any moment leaves the pointer to the last whole version.
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").text(
        os.path.join(table_path, "_current")
    )
    return {"table": os.path.join(table_path, version), "quarantine": quarantine_path}


def _current_version(spark: SparkSession, table_path: str) -> str | None:
    pointer = os.path.join(table_path, "_current")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pointer)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.schema("value string").text(pointer).agg({"value": "max"}).first()[0]


def read_feed_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(table_path, _current_version(spark, table_path)))


def run_title_mapping(spark: SparkSession, base_dir: str, destinations: Sequence[str], snapshot_root: str,
                      state_dir: str, run_date: dt.date | None = None) -> dict[str, str]:
    """Publish the title mapping, then fill null ids through the resumable search cascade
    and overwrite the published copies with the filled ids."""
    titles.publish_mapping(titles.title_id_mapping(spark, base_dir), destinations, snapshot_root, run_date)
    published = spark.read.parquet(destinations[0])
    rows = published.withColumn(
        "_case", F.when(F.col("title_id").isNull(), titles.case_key(F.col("full_title"), F.col("release_year").cast("string")))
    )
    filled = titles.backfill_resumable(rows.where(F.col("title_id").isNull()), "_case",
                                       titles.title_id_from_hits(spark, base_dir), state_dir)
    done = published.where(F.col("title_id").isNotNull()).unionByName(filled.drop("_case", "source").select(*published.columns))
    out = os.path.join(state_dir, "filled")
    _write(done, out)
    filled_table = spark.read.parquet(out)
    for path in destinations:
        _write(filled_table, path)
    return {"mapping": destinations[0], "filled": out}


def run_streaming_backfill(spark: SparkSession, base_dir: str, state_dir: str, export_dir: str,
                           run_ts: dt.datetime | None = None) -> dict[str, str]:
    """Worklist ids through the resumable cascade, exported with a run stamp."""
    w = titles.worklist(titles.platform_titles(spark, base_dir)).withColumn(
        "_case", titles.case_key(F.col("title"), T.lenient_year(F.col("release_year")).cast("string"))
    )
    out = titles.backfill_resumable(w, "_case", titles.title_id_from_hits(spark, base_dir), state_dir)
    out = out.select("title", "season", "release_year", "title_type", "title_id", F.col("source").alias("provider"))
    return {"export": titles.export_run(out, export_dir, run_ts)}


def run_attribution(spark: SparkSession, base_dir: str, export_dir: str, run_ts: dt.datetime | None = None) -> dict[str, str]:
    """Franchise titles with their distributor and studio, exported with a run stamp."""
    return {"export": titles.export_run(attribution.distributor_attribution(spark, base_dir), export_dir, run_ts)}


def run_deliveries(
    spark: SparkSession, deliveries: Mapping[str, str], out_dir: str, table: str = "ad_observations",
    synonyms: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, str]:
    """Load Parquet deliveries, by name and path, into the schema of ``table``, with a report of
    the column that served each declared one."""
    delivered = {name: spark.read.parquet(path) for name, path in deliveries.items()}
    return {
        "columns": _write(column_report(spark, delivered, SCHEMAS[table], synonyms), os.path.join(out_dir, "columns")),
        "rows": _write(conform_all(delivered, SCHEMAS[table], synonyms), os.path.join(out_dir, table)),
    }


def run_standardised_feed(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The current feed with final brands and advertisers, as a table."""
    return {"feed": _write(feed.ad_feed_standardised(spark, base_dir), os.path.join(out_dir, "standardised_feed"))}


def run_report_ingest(spark: SparkSession, base_dir: str, out_dir: str, year: int,
                      run_ts: dt.datetime | None = None) -> dict[str, str]:
    """Manifest with a run stamp, appended batch log, skipped unreadable files and the
    combined weekly table of the year."""
    manifest = reports.report_file_reconcile(spark, base_dir)
    paths = {"manifest": os.path.join(out_dir, "manifest")}
    reports.write_manifest(manifest, paths["manifest"], run_ts)
    landed = reports.landed_rows(spark, base_dir)
    paths["batch_log"] = os.path.join(out_dir, "batch_log")
    reports.append_batch_log(reports.batch_log(manifest, landed), paths["batch_log"], run_ts)
    paths["unreadable"] = _write(reports.unreadable_reports(landed), os.path.join(out_dir, "unreadable"))
    union = reports.union_reports(manifest.where(F.col("year") == year), landed)
    paths["weekly"] = _write(union, os.path.join(out_dir, f"weekly_year={year}"))
    return paths


def run_fx_quotes(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Flattened quotes of successful payloads and the quarantine of failed ones."""
    p = payloads(spark, base_dir)
    return {
        "quotes": _write(flatten_quotes(p).drop("utc_date"), os.path.join(out_dir, "quotes")),
        "rejects": _write(rejects(p), os.path.join(out_dir, "rejects")),
    }
