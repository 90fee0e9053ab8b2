"""Exactly-once incremental results for Structured Streaming jobs.

A streaming job here runs ``foreachBatch``: each micro-batch writes what it adds (a
mergeable partial aggregate, or recomputed rows for the keys it touched) into its own
folder ``batch=<id>`` below a log root, in overwrite mode. The streaming checkpoint
replays an unfinished batch with the same input files and the same id, so a replay
rewrites the same folder and nothing is lost or counted twice. The current result is
a grouped merge over the folders, which Spark plans like any other aggregate.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotlight.session import ensure_checkpoint_dir

BATCH_COL = "batch"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class PartialLog:
    """Folders of per-batch rows below ``root``, read back with their batch id."""

    def __init__(self, root: str, schema: T.StructType):
        self.root = root
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int, by: Sequence[str] = ()) -> None:
        """Write a batch's rows; ``by`` names columns whose values get folders of their own."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").partitionBy(*by).parquet(
            os.path.join(self.root, f"{BATCH_COL}={batch_id}")
        )

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Rows of every batch (or of batches with id <= ``upto``), with a ``batch`` column."""
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COL, T.LongType())])
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], full)
        df = spark.read.schema(full).option("basePath", self.root).parquet(self.root)
        return df if upto is None else df.where(F.col(BATCH_COL) <= upto)


def stream_source_path(base_dir: str, name: str) -> str:
    """Path a file stream can watch: the table folder, or a glob naming a single-file table."""
    path = os.path.join(base_dir, f"{name}.parquet")
    return path if os.path.isdir(path) else os.path.join(base_dir, f"{name}.parque[t]")


def read_stream(spark: SparkSession, base_dir: str, name: str, schema: str, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(base_dir, name))


def run_available(stream_df: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = stream_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()


def state_root(spark: SparkSession, job: str, base_dir: str) -> str:
    """Folder for a job's stream checkpoint and logs: below ``spark.checkpoint.dir``, one per input."""
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    tag = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:16]
    return os.path.join(root, "streams", job, tag)
