"""Quality rules for documents: a table of thresholds compiled into one projection.

Each rule bounds one ratio of a text. The ratios are built-in expressions over the text's
words and lines, so a whole corpus is judged in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.llm.tables import read_corpus, text_or_empty, words

WINDOW = 8

#: Frequent function words of the corpus languages (English, German, French, Spanish).
STOP_WORDS = (
    "the of and to in a is that it for on was be as with by this are or not "
    "der die das und ist in den von zu mit ein eine für auf nicht es im dem "
    "le la les de des et un une que est en du dans pour qui au il elle "
    "el los las del y que una por con para no se su lo"
).split()


class Rule(NamedTuple):
    """A document fails ``name`` unless ``low <= measure <= high``."""

    name: str
    measure: str
    low: float
    high: float


#: Bounds per measure; see ``MEASURES`` for what each one is.
RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 20.0),
    Rule("symbols", "symbols_per_word", 0.0, 0.1),
    Rule("stop_words", "stop_word_share", 0.01, 1.0),
    Rule("repeated_lines", "repeated_line_share", 0.0, 0.4),
    Rule("exclamations", "exclamations_per_word", 0.0, 0.5),
    Rule("stutter", "stutter_share", 0.0, 0.2),
)

#: Ratios of the counts that ``count_features`` adds.
MEASURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stutter_share": ("n_stutter", "n_words"),
}


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more."""

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i + 1, window)))

    def covered(keys: Column) -> Column:
        ordered = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return bind(ordered, lambda s: bind(repeats(s), lengths))

    def repeats(s: Column) -> Column:
        """Starts of the runs that have an equal neighbour in the sorted list, ascending."""
        same = lambda x, i, j: F.coalesce(F.get(s, i + j)["key"] == x["key"], F.lit(False))
        marked = F.transform(
            s, lambda x, i: F.when(((i > 0) & same(x, F.greatest(i, F.lit(1)), -1)) | same(x, i, 1), x["at"])
        )
        return F.array_sort(F.filter(marked, lambda at: at.isNotNull()))

    def lengths(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    count = bind(
        F.transform(tokens, lambda w: F.xxhash64(w)),
        lambda hashes: bind(
            runs(hashes), lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys))
        ),
    )
    return F.when(F.size(tokens) > window, count).otherwise(0)


def count_features(docs: DataFrame) -> DataFrame:
    """Add the counts behind the rules, as longs, to the columns of ``docs``.

    Null and empty texts count zero everywhere. Columns of ``docs`` that share a name with
    a count are replaced.
    """
    text = text_or_empty("text")
    tokens = F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_stop_words": F.size(F.filter(tokens, lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_lines": F.size(F.col("_lines")),
        "n_dup_lines": F.size(F.col("_lines")) - F.size(F.array_distinct(F.col("_lines"))),
        "n_repeat_words": repeated_words(tokens),
        "n_stutter": bind(tokens, lambda ws: F.size(F.filter(ws, lambda w, i: (i > 0) & (w == F.get(ws, i - 1))))),
    }
    split = docs.withColumns({"_words": words(text), "_lines": lines})
    return split.withColumns({name: value.cast("long") for name, value in counts.items()}).drop("_words", "_lines")


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Judge every row of ``docs``: adds the counts, ``base_failed``, ``failed_rules``, ``kept``.

    ``base_failed`` marks texts under 20 words and texts with over 30% of their words in
    repeated runs. ``failed_rules`` names the rules of the table that a text breaks; a
    ratio over zero words or lines is zero. Every row is returned, repeated rows too.
    """
    ratio = lambda top, bottom: F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(0.0)
    value = {name: ratio(*parts) for name, parts in MEASURES.items()}
    broken = [F.when(~value[r.measure].between(r.low, r.high), F.lit(r.name)) for r in rules]
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = count_features(docs).withColumns(
        {"base_failed": base, "failed_rules": F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")}
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_rules(read_corpus(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
