"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A run of these characters separates words.
SPACES = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` (documents, pages or labels) of a corpus folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and return a reader of the copy.

    Later steps read the copy, so a lost executor never repeats the work before it.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: str | Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null is empty."""
    return F.translate(text_or_empty(text), UPPER, LOWER)


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order, as an array."""
    return F.array_remove(F.split(text, SPACES), "")


def held_out(doc_id: str | Column, parts: int, part: int) -> Column:
    """True for the ids whose checksum falls into the part that training never sees."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % parts == part, F.lit(False))


def keep_one_each(docs: DataFrame, group: Callable[[DataFrame], DataFrame], largest: bool) -> DataFrame:
    """The row of ``docs`` with the largest or smallest doc_id of each group, as it is.

    ``group`` gets doc_id and text and adds ``group`` to each doc_id. The ids that it gets are
    row numbers, so rows with a null or repeated doc_id stay apart. A null doc_id comes last.
    """
    number = F.monotonically_increasing_id().alias("number")
    rows = saved(docs.select(F.struct("*").alias("row"), number), "numbered-rows")
    groups = group(rows.select(F.col("number").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("number"), "group")
    ids = rows.select("number", "row.doc_id")
    rank = F.struct(F.col("doc_id").isNotNull() if largest else F.col("doc_id").isNull(), "doc_id", "number")
    best = (F.max if largest else F.min)(rank).getField("number")
    kept = groups.join(ids, "number").groupBy("group").agg(best.alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")
