"""Row-order semantics without relying on physical order.

"First" always means first by explicit ordering columns. First non-null values are
``min_by`` aggregates, which Spark computes partially before the shuffle, so a key
holding a large share of all rows is combined map-side instead of landing whole in
one task. Global positions are computed from a range-partitioned sort with per-partition
offsets, never with an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotlight.session import cut_lineage


def order_struct(order_cols: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_cols])


def first_non_null(col: str | Column, order: Column) -> Column:
    """The value of ``col`` on the first row (by ``order``) where it is not null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.min_by(c, F.when(c.isNotNull(), order))


def first_value_parts(cols: Sequence[str], order: Column) -> list[Column]:
    """Partial first-non-null aggregates: per column a struct (value, ordering of that value).

    Re-aggregating the parts with :func:`merge_first_value_parts` gives the same result
    as aggregating the rows in one step, so pre-aggregation by a finer key is exact.
    """
    out = []
    for c in cols:
        o = F.when(F.col(c).isNotNull(), order)
        out.append(F.struct(F.min_by(F.col(c), o).alias("v"), F.min(o).alias("o")).alias(c))
    return out


def merge_first_value_parts(cols: Sequence[str]) -> list[Column]:
    return [
        F.struct(F.min_by(F.col(f"{c}.v"), F.col(f"{c}.o")).alias("v"), F.min(F.col(f"{c}.o")).alias("o")).alias(c)
        for c in cols
    ]


def unwrap_parts(cols: Sequence[str]) -> list[Column]:
    return [F.col(f"{c}.v").alias(c) for c in cols]


def _index_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pid = TaskContext.get().partitionId()
    offset = 0
    for pdf in batches:
        n = len(pdf)
        pdf = pdf.copy()
        pdf["_pid"] = pid
        pdf["_local"] = range(offset, offset + n)
        offset += n
        yield pdf


def global_positions(df: DataFrame, order_cols: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Attach the 1-based position of each row in a total order.

    Rows are range-partitioned and sorted on the ordering, numbered within each
    partition, and shifted by the row counts of the partitions before them. The indexed
    rows are checkpointed so the numbering and the offsets see the same partitioning.
    """
    spark = df.sparkSession
    ordering = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *ordering).sortWithinPartitions(*ordering)
    schema = T.StructType(sorted_df.schema.fields + [T.StructField("_pid", T.IntegerType()), T.StructField("_local", T.LongType())])
    indexed = cut_lineage(sorted_df.mapInPandas(_index_partition, schema))
    counts = sorted(
        (r._pid, r.c) for r in indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("c")).collect()
    )
    offsets, running = [], 0
    for pid, c in counts:
        offsets.append((pid, running))
        running += c
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    return (
        indexed.join(F.broadcast(off_df), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_pid", "_local", "_offset")
    )
