"""Exact duplicate removal that splits off the heavy hitters.

Most texts are unique or rare; a few boilerplate texts can make up a third of a corpus. A
frequent-items sketch (Misra-Gries counters) names candidates for those, an exact count
verifies them, and the verified ones are broadcast, so their rows never meet in a shuffle.
All other rows are grouped by digest in an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotlight.llm.tables import ascii_lower, read_corpus, saved

#: Most digests that the sketch may report and the job then broadcasts, and the counters it
#: keeps: every digest with over 1 / COUNTERS of the rows is found.
HITTERS, COUNTERS = 1000, 8192


def heavy_digests(prints: DataFrame, hitters: int = HITTERS, counters: int = COUNTERS) -> DataFrame:
    """Frequent digests with their exact ``keep_id`` and ``group_size``; at most ``hitters``."""
    sketch = prints.select(F.xxhash64("digest").alias("item")).agg(
        F.expr(f"approx_top_k(item, {hitters}, {counters})").alias("top")
    )
    items = sketch.select(F.explode("top.item").alias("item"))
    frequent = prints.join(F.broadcast(items), F.xxhash64("digest") == F.col("item"), "left_semi")
    sizes = frequent.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return sizes.where("group_size > 1").orderBy(F.desc("group_size"), "digest").limit(hitters)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal but for the case of A-Z.

    Returns one row per row of ``docs``: doc_id, keep_id (the largest doc_id of the
    group), group_size, kept and text_sha256. A null text equals an empty one. Rows that
    repeat a doc_id with an equal text get the same answer.
    """
    digest = F.unhex(F.sha2(ascii_lower("text"), 256))
    prints = saved(docs.select("doc_id", digest.alias("digest")), "digests")
    heavy = saved(heavy_digests(prints), "heavy-digests")
    marked = prints.join(F.broadcast(heavy), "digest", "left")
    same = Window.partitionBy("digest")
    rare = (
        marked.where(F.col("group_size").isNull())
        .select("digest", "doc_id")
        .withColumns({"keep_id": F.max("doc_id").over(same), "group_size": F.count(F.lit(1)).over(same)})
    )
    frequent = marked.where(F.col("group_size").isNotNull())
    return frequent.unionByName(rare).select(
        "doc_id",
        "keep_id",
        F.col("group_size").cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group every document with its exact copies and name the one that stays."""
    return exact_duplicates(read_corpus(spark, base_dir, "documents"))
