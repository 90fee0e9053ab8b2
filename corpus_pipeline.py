"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
what a stage returns to shared storage and hands the copy to the next one. All stages but
the last return rows with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.llm.exact import exact_duplicates
from spotlight.llm.mixing import mix_sources
from spotlight.llm.near import near_duplicates
from spotlight.llm.packing import document_pieces, pack
from spotlight.llm.rules import apply_rules
from spotlight.llm.tables import keep_one_each, read_corpus, saved
from spotlight.llm.tokens import tokenizer_path


def with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` beside the whole row, which results of an operator then can't replace."""
    return docs.select(F.struct("*").alias("row"), *columns)


def pass_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects, empty ones among them.

    Unlike a filter, which Spark would move below the projection and so compute the measures
    again, ``inline`` reads the verdict that is there.
    """
    return apply_rules(with_row(docs, "text")).select(F.inline(F.when(F.col("kept"), F.array("row"))))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest doc_id of each group of equal texts."""
    return keep_one_each(docs, lambda rows: exact_duplicates(rows).withColumnRenamed("keep_id", "group"), largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near duplicates."""
    return keep_one_each(docs, lambda rows: near_duplicates(rows).withColumnRenamed("class_id", "group"), largest=False)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mix_sources(with_row(docs, "doc_id", "source", "text")).select("row", copies).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences; one row per piece of a document."""
    return pack(saved(document_pieces(docs, tokenizer_path("byte_bpe_50k.json")), "pieces"))


STAGES = [
    ("quality rules", pass_rules),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
