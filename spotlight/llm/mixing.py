"""Mixing sources to target weights by entropy balancing.

Every source gets a share of the mix in words. Within a source, each document gets an
expected number of copies between zero and two: the distribution closest in entropy to
"one copy, give or take" whose words add up to the source's target. Its dual has one
multiplier per source; Newton steps over the whole corpus find it, and the rates are then
rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotlight.llm.tables import read_corpus, saved, text_or_empty, words

#: Most copies of a document, weights that sources take in turn, and words of the mix per
#: word of the corpus.
MOST, WEIGHTS, SHARE = 2, (3, 1, 2), 1.5

#: Newton steps at most, and the largest gap to a target that ends them sooner.
STEPS, GAP = 40, 1e-4

#: Steps of the scale on which documents of a source are ranked for rounding.
RANKS = 8192


def same_source() -> Column:
    """Join condition on source between the aliases ``s`` and ``t``; null equals null."""
    return F.col("s.source").eqNullSafe(F.col("t.source"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words that the mix takes from each source: source, source_size, target.

    Sources sorted by code point, null last, take ``weights`` in turn. A target stops at
    ``MOST`` times its source's size; what is over goes to the others by weight until no
    target is above its limit. The rows are one per source, numbered in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    table = saved(
        totals.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn.cast("int")]), "source-weights"
    )
    limit = MOST * F.col("source_size")
    rate = 0.0
    while True:
        full = limit <= F.col("weight") * rate
        row = table.agg(
            (share * F.sum("source_size")).alias("wanted"),
            F.sum(F.when(full, limit)).alias("fixed"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if not row.open or not row.wanted:
            break
        higher = (row.wanted - (row.fixed or 0)) / row.open
        if higher <= rate * (1 + 1e-12):
            break
        rate = higher
    return table.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * rate).alias("target"))


def copy_rate(multiplier: Column, size: Column, mean: Column) -> Column:
    """Expected copies: two fair draws, tilted exponentially by the multiplier and the size."""
    return MOST / (1 + F.exp(-multiplier * size / mean))


def solve_multipliers(sizes: DataFrame, targets: DataFrame, steps: int = STEPS, gap: float = GAP) -> DataFrame:
    """Add ``mean`` and ``multiplier`` per source so that expected words meet the targets.

    Documents of equal size in a source have equal rates, so the steps run over counts of
    sizes. Each source keeps the interval that holds its root; a Newton step that leaves it
    is replaced by the middle. The largest relative gap ends the loop. A source whose target
    is its limit needs no steps: its multiplier is infinite.
    """
    counts = saved(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    means = counts.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    part = F.col("s.target") / (MOST * F.col("s.source_size"))
    start = F.when(part >= 1 - 1e-12, F.lit(float("inf"))).when(part > 0, F.ln(part / (1 - part))).otherwise(0.0)
    state = saved(
        targets.alias("s")
        .join(means.alias("t"), same_source(), "left")
        .select("s.*", F.coalesce("t.mean", F.lit(1.0)).alias("mean"))
        .withColumns({"low": F.lit(-60.0), "high": F.lit(60.0), "multiplier": start}),
        "multipliers",
    )
    for _ in range(steps):
        m, size = F.col("s.multiplier"), F.col("t.size")
        rate = copy_rate(m, size, F.col("s.mean"))
        words_taken = F.sum(F.col("t.n") * size * rate)
        slope = F.sum(F.col("t.n") * size * size / F.col("s.mean") * rate * (1 - rate / MOST))
        now = (
            counts.alias("t")
            .join(state.alias("s"), same_source())
            .groupBy("t.source")
            .agg(words_taken.alias("expected"), slope.alias("slope"))
        )
        over = F.col("expected") - F.col("target")
        low, high = F.when(over < 0, F.col("multiplier")).otherwise(F.col("low")), F.when(
            over > 0, F.col("multiplier")
        ).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.try_divide(over, F.col("slope"))
        step = F.when(newton.between(F.col("low"), F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = saved(
            state.alias("s")
            .join(now.alias("t"), same_source(), "left")
            .select("s.*", F.coalesce("t.expected", F.lit(0.0)).alias("expected"), F.coalesce("t.slope", F.lit(0.0)).alias("slope"))
            .withColumns({"low": low, "high": high})
            .withColumn("gap", F.when(F.col("target") > 0, F.abs(over) / F.col("target")).otherwise(0.0))
            .withColumn("multiplier", F.when(F.col("gap") > gap, step).otherwise(F.col("multiplier")))
            .drop("expected", "slope"),
            "multipliers",
        )
        worst = state.agg(F.max("gap")).first()[0]
        state = state.drop("gap")
        if worst is None or worst <= gap:
            break
    return state.select("source", "source_size", "target", "mean", F.round("multiplier", 9).alias("multiplier"))


def _rank(doc_id: Column, rate: Column, copy: int) -> Column:
    """Where the ``copy``-th copy of a document stands in its source, 0 first."""
    draw = F.pmod(F.xxhash64(doc_id), F.lit(1 << 40)) / float(1 << 40)
    return F.floor((MOST - (rate - draw - copy)) * (RANKS / (MOST + 2))).cast("int")


def round_rates(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add to each source where its copies end: ``cut`` and the one closing document.

    Copies are ranked by rate less a draw fixed by the doc_id, which takes each document
    as often as its rate says. All ranks that fit the target whole are in; then the one
    further copy that comes closest to what is left is added, if any brings it closer.
    """
    rate = copy_rate(F.col("multiplier"), F.col("size"), F.col("mean"))
    offers = (
        sizes.where("size > 0").alias("s").join(sources.alias("t"), same_source()).select("s.doc_id", "s.size", "t.*")
        .select("*", F.explode(F.array(*[_rank(F.col("doc_id"), rate, k) for k in range(MOST)])).alias("rank"))
    )
    by_rank = offers.groupBy("source", "rank").agg(F.sum("size").alias("words"), F.first("target").alias("target"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("rank"))
    fits = by_rank.withColumn("taken", running).where("taken <= target")
    cuts = saved(
        sources.alias("s")
        .join(fits.groupBy("source").agg(F.max("rank").alias("cut"), F.max("taken").alias("taken")).alias("t"), same_source(), "left")
        .select("s.*", F.coalesce("t.cut", F.lit(-1)).alias("cut"), (F.col("s.target") - F.coalesce("t.taken", F.lit(0))).alias("rest")),
        "mix-cuts",
    )
    left = F.col("t.rest")
    closing = (
        offers.alias("s")
        .join(cuts.alias("t"), same_source())
        .where((F.col("s.rank") > F.col("t.cut")) & (F.abs(left - F.col("s.size")) < left))
        .groupBy("s.source")
        .agg(F.min(F.struct(F.abs(left - F.col("s.size")), F.col("s.doc_id"))).alias("best"))
    )
    return saved(
        cuts.alias("s").join(closing.alias("t"), same_source(), "left").select("s.*", F.col("t.best.doc_id").alias("closing")),
        "mix-sources",
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """Add to every row of ``docs``: size, source_size, target, copies and taken.

    ``size`` counts words; null and empty texts have none and get no copies. ``copies`` is
    0, 1 or 2 and ``taken`` is copies times size. The answer depends on doc_id, source and
    size alone, so reruns agree. Rows that repeat a doc_id count apart; columns of ``docs``
    named like a result are replaced.
    """
    results = ("size", "source_size", "target", "copies", "taken")
    docs = docs.drop(*results).withColumn("size", F.size(words(text_or_empty("text"))).cast("long"))
    sizes = saved(docs.select("doc_id", "source", "size"), "sizes")
    sources = round_rates(sizes, solve_multipliers(sizes, source_targets(sizes)))
    rate = copy_rate(F.col("t.multiplier"), F.col("s.size"), F.col("t.mean"))
    ranked = [(_rank(F.col("s.doc_id"), rate, k) <= F.col("t.cut")).cast("int") for k in range(MOST)]
    closing = F.coalesce(F.col("s.doc_id") == F.col("t.closing"), F.lit(False)).cast("int")
    copies = F.when(F.col("s.size") > 0, F.least(sum(ranked, closing), F.lit(MOST))).otherwise(0)
    mixed = docs.alias("s").join(sources.alias("t"), same_source(), "left")
    return mixed.select("s.*", "t.source_size", "t.target", copies.alias("copies")).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into the mix."""
    mixed = mix_sources(read_corpus(spark, base_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
