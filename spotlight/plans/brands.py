"""Brand resolution: map raw ad-feed brand spellings to a hand-kept master.

The feed (``ad_observations``) is large and skewed (one brand can hold a big share of
all rows); the master (``brand_master``) is a dictionary. Every job normalises names
with the company-name key, collapses the feed to one row per key with partial
aggregation, and resolves keys with exact joins first and the exact fuzzy search of
``spotlight.operators.fuzzy`` only on what remains.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotlight.functions import text as T
from spotlight.functions.similarity import shared_token_count, token_array, token_jaccard
from spotlight.operators import fuzzy
from spotlight.operators.clustering import greedy_leaders
from spotlight.operators.ordering import (
    first_value_parts,
    global_positions,
    merge_first_value_parts,
    order_struct,
    unwrap_parts,
)
from spotlight.session import cut_lineage
from spotlight.sources import read_table

FUZZY_THRESHOLD = 90.0
FEED_ORDER = ("obs_id", "loaded_at")
OBS_COLUMNS = (
    "source_advertiser", "source_brand", "brand_id", "raw_brand", "curated_brand",
    "legal_name", "advertiser_id", "curated_advertiser",
)
MATCH_LABELS = {"exact": "EXACTA", "fuzzy": "FUZZY"}
NO_MATCH_LABEL = "SIN MATCH"


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_observations")


def master(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "brand_master")


# ---------------------------------------------------------------- keys and filters


def company_name_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match key and clustering key of every distinct brand and advertiser spelling."""
    f = feed(spark, base_dir)
    m = master(spark, base_dir)
    values = (
        f.select(F.explode(F.array("source_brand", "source_advertiser", "curated_advertiser")).alias("value"))
        .unionByName(m.select(F.explode(F.array("alias", "clean_brand", "advertiser")).alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.select(
        "value",
        T.company_name_key(F.col("value")).alias("match_key"),
        T.cluster_name_key(F.col("value")).alias("cluster_key"),
    )


def placeholder_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag, per feed row, which brand or advertiser column holds a placeholder."""
    f = feed(spark, base_dir)
    flags = {
        "in_source_brand": T.is_placeholder(F.col("source_brand")),
        "in_raw_brand": T.is_placeholder(F.col("raw_brand")),
        "in_curated_brand": T.is_placeholder(F.col("curated_brand")),
        "in_curated_advertiser": T.is_placeholder(F.col("curated_advertiser")),
    }
    out = f.select("obs_id", "loaded_at", *[v.alias(k) for k, v in flags.items()])
    return out.withColumn(
        "has_placeholder",
        F.col("in_source_brand") | F.col("in_raw_brand") | F.col("in_curated_brand") | F.col("in_curated_advertiser"),
    )


def brand_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw brand spelling (nulls one group) and their share of all rows."""
    f = feed(spark, base_dir)
    total = f.count()
    return (
        f.groupBy("source_brand")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("share", F.col("n") / F.lit(float(total) if total else None))
    )


def column_profile(f: DataFrame) -> DataFrame:
    """Row count, non-null, blank and distinct counts of every column.

    Each column is scanned and counted alone: counting the distinct values of all columns at
    once would repeat every row for each of them.
    """

    def counts(column: str) -> DataFrame:
        c = F.col(column)
        per_value = f.groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("n"))
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
        is_blank = F.trim(c) == "" if f.schema[column].dataType.simpleString() == "string" else F.lit(False)
        return per_value.agg(
            F.lit(column).alias("column"), total(F.lit(True)).alias("rows"), total(c.isNotNull()).alias("non_null"),
            total(is_blank).alias("blank"), F.count(c).alias("distinct"),
        )

    return reduce(DataFrame.unionAll, map(counts, f.columns))


def feed_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile of the ad feed, the check before and after each load."""
    return column_profile(feed(spark, base_dir))


def brand_distinct_keys_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-blank brand keys per media and month, estimated with theta sketches.

    A sketch keeps up to 16,384 hashes: smaller groups are exact, larger ones within about
    one percent. One scan and one partial aggregation serve every group size.
    """
    utc = F.convert_timezone(None, F.lit("UTC"), F.col("observed_at"))
    key = F.nullif(T.company_name_key(F.col("source_brand")), F.lit(""))
    keys = feed(spark, base_dir).select("media", F.trunc(F.to_date(utc), "month").alias("month"), key.alias("key"))
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("key", 14))
    return keys.groupBy("media", "month").agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("brands_estimate"))


# ---------------------------------------------------------------- master indexes


def master_indexes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alias, clean-brand and advertiser indexes of the master: first row per key."""
    m = master(spark, base_dir)
    keyed = m.select(
        "row_ord", "alias", "clean_brand", "advertiser",
        F.explode(
            F.array(
                F.struct(F.lit("alias").alias("index"), T.company_name_key(F.col("alias")).alias("key")),
                F.struct(F.lit("clean").alias("index"), T.company_name_key(F.col("clean_brand")).alias("key")),
                F.struct(F.lit("advertiser").alias("index"), T.company_name_key(F.col("advertiser")).alias("key")),
            )
        ).alias("ix"),
    ).where(F.col("ix.key") != "")
    row = F.struct("row_ord", "alias", "clean_brand", "advertiser")
    return (
        keyed.groupBy(F.col("ix.index").alias("index"), F.col("ix.key").alias("key"))
        .agg(F.min_by(row, F.col("row_ord")).alias("r"))
        .select("index", "key", "r.row_ord", "r.alias", "r.clean_brand", "r.advertiser")
    )


def brand_master_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    return master_indexes(spark, base_dir)


def _index(indexes: DataFrame, name: str) -> DataFrame:
    return indexes.where(F.col("index") == name).drop("index")


# ---------------------------------------------------------------- feed collapse


def without_placeholders(f: DataFrame, cols=("source_brand", "curated_advertiser")) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~T.is_placeholder(F.col(c))
    return f.where(cond)


COLLAPSE_COLUMNS = list(OBS_COLUMNS) + ["advertiser_used"]


def collapse_partials(f: DataFrame, *parts: Column) -> DataFrame:
    """Mergeable per-key partials of the collapse: (brand_key, n, first-value parts).

    With ``parts``, named columns, each of their values has partials of its own.

    Two-level aggregation: first by the raw spelling (map-side combined, so a hot brand
    never lands whole in a task), then the key is computed once per spelling and the
    partial first values are merged per key. The key comes from the aggregated value, as Spark
    would otherwise filter each row by its key before the aggregation. Partials of disjoint row sets merge with
    :func:`collapse_merge` into exactly the partials of their union.
    """
    order = order_struct(FEED_ORDER)
    advertiser_used = F.when(
        T.blank_to_null(F.col("curated_advertiser")).isNotNull(), F.col("curated_advertiser")
    ).otherwise(F.col("source_advertiser"))
    per_spelling = (
        f.withColumn("advertiser_used", advertiser_used)
        .groupBy(F.col("source_brand").alias("_spelling"), *parts)
        .agg(F.count(F.lit(1)).alias("n"), *first_value_parts(COLLAPSE_COLUMNS, order))
        .withColumn("brand_key", T.company_name_key(T.strip_ws(F.col("source_brand.v"))))
        .drop("_spelling")
        .where(F.col("brand_key") != "")
    )
    return collapse_merge(per_spelling, [c for c in per_spelling.columns if c not in ("brand_key", "n", *COLLAPSE_COLUMNS)])


def collapse_merge(partials: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    return partials.groupBy("brand_key", *parts).agg(
        F.sum("n").cast("bigint").alias("n"), *merge_first_value_parts(COLLAPSE_COLUMNS)
    )


def collapse_finish(partials: DataFrame) -> DataFrame:
    return partials.select("brand_key", F.col("n").cast("bigint").alias("n"), *unwrap_parts(COLLAPSE_COLUMNS))


def collapse_by_brand(f: DataFrame) -> DataFrame:
    """One row per brand key: row count and first non-null attributes by (obs_id, loaded_at)."""
    return collapse_finish(collapse_partials(f))


def brand_observation_collapse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed collapsed to one row per normalised brand, placeholder rows dropped."""
    out = collapse_by_brand(without_placeholders(feed(spark, base_dir)))
    return out.select("brand_key", "n", *OBS_COLUMNS, "advertiser_used")


# ---------------------------------------------------------------- cascade


def _guarded_fuzzy(probe: DataFrame, probe_col: str, choices: DataFrame, choice_col: str, threshold: float) -> DataFrame:
    """Best choice reaching the threshold, with the token guard applied to that single best."""
    best = fuzzy.best_matches(probe, probe_col, choices, choice_col, scorer="token_set", threshold=threshold)
    guard = (shared_token_count(F.col("key"), F.col("match")) >= 2) | (
        token_jaccard(F.col("key"), F.col("match")) >= 0.5
    )
    return best.where(F.col("match").isNotNull()).withColumn("guard_ok", guard)


def match_cascade(collapsed: DataFrame, indexes: DataFrame, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Five tiers, each on the previous residual: alias exact, clean exact, brand fuzzy,
    advertiser exact, advertiser fuzzy. Returns the collapsed rows with match columns."""
    indexes = cut_lineage(indexes)
    alias_ix = _index(indexes, "alias")
    clean_ix = _index(indexes, "clean")
    adv_ix = _index(indexes, "advertiser")
    rows = cut_lineage(collapsed.withColumn("advertiser_key", T.company_name_key(F.col("advertiser_used"))))

    def hit(ix: DataFrame, prefix: str) -> DataFrame:
        return ix.select(
            F.col("key").alias(f"{prefix}_key"),
            F.col("alias").alias(f"{prefix}_alias"),
            F.col("clean_brand").alias(f"{prefix}_clean"),
            F.col("advertiser").alias(f"{prefix}_adv"),
        )

    keys = rows.select("brand_key", "advertiser_key")
    t1 = keys.join(hit(alias_ix, "t1"), F.col("brand_key") == F.col("t1_key"), "inner").select("brand_key", "t1_key", "t1_alias", "t1_clean", "t1_adv")
    rest = keys.join(t1.select("brand_key"), "brand_key", "left_anti")
    t2 = rest.join(hit(clean_ix, "t2"), F.col("brand_key") == F.col("t2_key"), "inner").select("brand_key", "t2_key", "t2_alias", "t2_clean", "t2_adv")
    rest = rest.join(t2.select("brand_key"), "brand_key", "left_anti")

    brand_choices = alias_ix.select("key").unionByName(clean_ix.select("key")).distinct()
    # scored once and saved: the result feeds both the next residual and the output
    f3 = cut_lineage(_guarded_fuzzy(rest, "brand_key", brand_choices, "key", threshold))
    # the fuzzy hit takes the alias-index row when the key is an alias key, else the clean-index row
    f3_rows = (
        f3.where("guard_ok")
        .join(hit(alias_ix, "a3"), F.col("match") == F.col("a3_key"), "left")
        .join(hit(clean_ix, "c3"), F.col("match") == F.col("c3_key"), "left")
        .select(
            F.col("key").alias("brand_key"),
            F.col("match").alias("t3_key"),
            F.floor("score").cast("int").alias("t3_score"),
            F.when(F.col("a3_key").isNotNull(), F.col("a3_alias")).otherwise(F.col("c3_alias")).alias("t3_alias"),
            F.when(F.col("a3_key").isNotNull(), F.col("a3_clean")).otherwise(F.col("c3_clean")).alias("t3_clean"),
            F.when(F.col("a3_key").isNotNull(), F.col("a3_adv")).otherwise(F.col("c3_adv")).alias("t3_adv"),
        )
    )
    rest = rest.join(f3_rows.select("brand_key"), "brand_key", "left_anti").where(F.col("advertiser_key") != "")
    t4 = rest.join(hit(adv_ix, "t4"), F.col("advertiser_key") == F.col("t4_key"), "inner").select("brand_key", "t4_key", "t4_adv")
    rest = rest.join(t4.select("brand_key"), "brand_key", "left_anti")
    f5 = cut_lineage(_guarded_fuzzy(rest, "advertiser_key", adv_ix.select("key"), "key", threshold))
    f5_rows = (
        f5.where("guard_ok")
        .join(hit(adv_ix, "a5"), F.col("match") == F.col("a5_key"))
        .select(
            F.col("key").alias("advertiser_key"),
            F.col("match").alias("t5_key"),
            F.floor("score").cast("int").alias("t5_score"),
            F.col("a5_adv").alias("t5_adv"),
        )
    )
    t5 = rest.join(f5_rows, "advertiser_key").select("brand_key", "t5_key", "t5_score", "t5_adv")

    out = (
        rows.join(t1, "brand_key", "left")
        .join(t2, "brand_key", "left")
        .join(f3_rows, "brand_key", "left")
        .join(t4, "brand_key", "left")
        .join(t5, "brand_key", "left")
    )
    tier = (
        F.when(F.col("t1_key").isNotNull(), 1)
        .when(F.col("t2_key").isNotNull(), 2)
        .when(F.col("t3_key").isNotNull(), 3)
        .when(F.col("t4_key").isNotNull(), 4)
        .when(F.col("t5_key").isNotNull(), 5)
    )
    out = out.withColumn("_tier", tier)
    t = F.col("_tier")
    match_type = F.when(t.isin(1, 2, 4), "exact").when(t.isin(3, 5), "fuzzy").otherwise("none")
    return out.select(
        "brand_key",
        *OBS_COLUMNS,
        "n",
        F.when(t <= 3, "brand").when(t >= 4, "advertiser").alias("match_scope"),
        match_type.alias("match_type"),
        F.when(t.isin(1, 2, 4), 100).when(t == 3, F.col("t3_score")).when(t == 5, F.col("t5_score")).otherwise(0).cast("int").alias("score"),
        F.coalesce("t1_alias", "t2_alias", "t3_alias").alias("master_alias"),
        F.coalesce("t1_clean", "t2_clean", "t3_clean").alias("clean_brand"),
        F.coalesce("t1_adv", "t2_adv", "t3_adv", "t4_adv", "t5_adv").alias("advertiser"),
        "advertiser_key",
        F.coalesce("t1_key", "t2_key", "t3_key").alias("matched_alias_key"),
        F.coalesce("t4_key", "t5_key").alias("matched_advertiser_key"),
        (F.coalesce(t, F.lit(0)) == 3).alias("is_new_variant"),
        F.when(t.isNotNull(), "accepted").otherwise("review").alias("decision"),
        F.coalesce(
            F.element_at(F.create_map(*[F.lit(x) for kv in MATCH_LABELS.items() for x in kv]), match_type),
            F.lit(NO_MATCH_LABEL),
        ).alias("match_label"),
    )


def brand_match_cascade(spark: SparkSession, base_dir: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Resolve every distinct raw brand of the feed through the five-tier cascade."""
    collapsed = collapse_by_brand(without_placeholders(feed(spark, base_dir)))
    return match_cascade(collapsed, master_indexes(spark, base_dir), threshold)


def mapping_drift(f: DataFrame, indexes: DataFrame, cutoff: dt.datetime, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Brand keys whose advertiser differs between the rows loaded before ``cutoff`` and all rows.

    One scan gives the partial aggregates of both parts, which merge into the later state. A key
    can only resolve otherwise if its advertiser key changed, so just those are matched, once
    for each state.
    """
    early = F.coalesce(F.col("loaded_at") < F.lit(cutoff), F.lit(False))
    partials = cut_lineage(collapse_partials(without_placeholders(f), early.alias("early")))
    before, after = collapse_finish(partials.where("early")), collapse_finish(collapse_merge(partials))
    advertiser = T.company_name_key(F.col("advertiser_used"))
    keys = lambda state, name: state.select("brand_key", advertiser.alias(name))
    moved = cut_lineage(
        keys(before, "a").join(keys(after, "b"), "brand_key").where(~F.col("a").eqNullSafe(F.col("b"))).select("brand_key")
    )
    sides = []
    for state, name in ((before, "before"), (after, "after")):
        matched = match_cascade(state.join(moved, "brand_key", "left_semi"), indexes, threshold)
        sides.append(matched.select("brand_key", *(F.col(c).alias(f"{new}_{name}") for c, new in (("advertiser", "advertiser"), ("match_scope", "scope"), ("n", "n")))))
    old, new = F.col("advertiser_before"), F.col("advertiser_after")
    change = F.when(old.isNull(), "gained").when(new.isNull(), "lost").otherwise("switched")
    return sides[0].join(sides[1], "brand_key").where(~old.eqNullSafe(new)).select(
        "brand_key", change.alias("change"), "advertiser_before", "advertiser_after", "scope_before", "scope_after", "n_before", "n_after"
    )


def brand_mapping_drift(
    spark: SparkSession, base_dir: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Brands whose advertiser changed since ``cutoff``, through late or corrected rows."""
    return mapping_drift(feed(spark, base_dir), master_indexes(spark, base_dir), cutoff)


def excluded_placeholder_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows the cascade leaves out: a placeholder in the brand or the curated advertiser."""
    f = feed(spark, base_dir)
    return f.where(T.is_placeholder(F.col("source_brand")) | T.is_placeholder(F.col("curated_advertiser")))


# ---------------------------------------------------------------- single-field match


def brand_match_single_field(spark: SparkSession, base_dir: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Older entry point: exact alias match, else best token-set ratio over all aliases.

    Misses keep their best score, so the fuzzy step is an exhaustive best match (ties to
    the smallest master row) over the alias dictionary.
    """
    f = without_placeholders(feed(spark, base_dir), ("source_brand",))
    order = order_struct(FEED_ORDER)
    per_spelling = (
        f.groupBy(F.col("source_brand").alias("_spelling"))
        .agg(F.count(F.lit(1)).alias("n"), *first_value_parts(["source_brand"], order))
        .withColumn("brand_key", T.company_name_key(F.col("source_brand.v")))
        .drop("_spelling")
        .where(F.col("brand_key") != "")
    )
    rows = cut_lineage(
        per_spelling.groupBy("brand_key")
        .agg(F.sum("n").cast("bigint").alias("n"), *merge_first_value_parts(["source_brand"]))
        .select("brand_key", F.col("source_brand.v").alias("raw_name"), "n")
    )
    alias_ix = cut_lineage(_index(master_indexes(spark, base_dir), "alias"))
    exact = rows.join(alias_ix.select(F.col("key").alias("brand_key"), "alias", "clean_brand", "advertiser"), "brand_key")
    rest = rows.join(exact.select("brand_key"), "brand_key", "left_anti")
    best = fuzzy.best_matches(rest, "brand_key", alias_ix, "key", scorer="token_set", tie_col="row_ord")
    fuzzy_rows = (
        rest.join(best.withColumnRenamed("key", "brand_key"), "brand_key", "left")
        .withColumn("score", F.floor(F.coalesce("score", F.lit(0.0))).cast("int"))
        .withColumn("ok", F.col("score") >= F.lit(threshold))
        .join(
            alias_ix.select(F.col("key").alias("match"), "alias", "clean_brand", "advertiser"), "match", "left"
        )
        .select(
            "brand_key", "raw_name", "n",
            F.when(F.col("ok"), "fuzzy").otherwise("none").alias("match_type"),
            "score",
            F.when(F.col("ok"), F.col("alias")).alias("master_alias"),
            F.when(F.col("ok"), F.col("clean_brand")).alias("clean_brand"),
            F.when(F.col("ok"), F.col("advertiser")).alias("advertiser"),
            F.when(F.col("ok"), "accepted").otherwise("review").alias("decision"),
        )
    )
    exact_rows = exact.select(
        "brand_key", "raw_name", "n", F.lit("exact").alias("match_type"), F.lit(100).alias("score"),
        F.col("alias").alias("master_alias"), "clean_brand", "advertiser", F.lit("accepted").alias("decision"),
    )
    return exact_rows.unionByName(fuzzy_rows)


def threshold_report(matches: DataFrame, f: DataFrame) -> DataFrame:
    """What each threshold from 0 to 100 would accept, and how often reviewers agree with it.

    ``matches`` has the best master row of every brand key without an exact match, however low its
    score. The feed ``f`` shrinks to one row per pair of spellings before it meets them.
    """
    # A key that needs the count is not computed for each row of the feed.
    key = lambda c: F.when(F.col("rows") > 0, T.company_name_key(F.col(c)))
    pairs = (
        without_placeholders(f, ("source_brand", "curated_brand"))
        .groupBy("source_brand", "curated_brand").agg(F.count(F.lit(1)).alias("rows"))
        .select(key("source_brand").alias("brand_key"), key("curated_brand").alias("curated_key"), "rows")
        .where((F.col("brand_key") != "") & (F.col("curated_key") != ""))
        .groupBy("brand_key", "curated_key").agg(F.sum("rows").alias("rows"))
    )
    agrees = F.col("curated_key") == T.company_name_key(F.col("clean_brand"))
    reviews = (
        pairs.join(matches.select("brand_key", "clean_brand"), "brand_key")
        .groupBy("brand_key").agg(F.sum("rows").alias("reviewed"), F.sum(F.when(agrees, F.col("rows"))).alias("agreeing"))
    )
    counts = ("brands", "placements", "reviewed", "agreeing")
    by_score = (
        matches.select("brand_key", "score", F.lit(1).alias("brands"), F.col("n").alias("placements"))
        .join(reviews, "brand_key", "left")
        .groupBy("score").agg(*(F.sum(c).alias(c) for c in counts))
    )
    reached = by_score.select(F.explode(F.sequence(F.lit(0), F.col("score"))).alias("threshold"), *counts)
    reached = reached.groupBy("threshold").agg(*(F.sum(c).alias(c) for c in counts))
    steps = matches.sparkSession.range(101).select(F.col("id").cast("int").alias("threshold"))
    return (
        steps.join(reached, "threshold", "left")
        .select("threshold", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))
        .withColumn("precision", F.try_divide(F.col("agreeing"), F.col("reviewed")))
    )


def brand_threshold_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brands accepted and reviewers' agreement at every fuzzy threshold of the single-field match."""
    matches = brand_match_single_field(spark, base_dir, threshold=0).where(F.col("match_type") != "exact")
    return threshold_report(cut_lineage(matches.select("brand_key", "score", "n", "clean_brand")), feed(spark, base_dir))


def brand_best_match_token_set(spark: SparkSession, base_dir: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Best alias key per feed brand key on token-set ratio, with the token guard."""
    left = (
        feed(spark, base_dir).select("source_brand").where(F.col("source_brand").isNotNull()).distinct()
        .select(T.company_name_key(F.col("source_brand")).alias("brand_key")).where(F.col("brand_key") != "").distinct()
    )
    right = (
        master(spark, base_dir).select(T.company_name_key(F.col("alias")).alias("alias_key"))
        .where(F.col("alias_key") != "").distinct()
    )
    best = fuzzy.best_matches(left, "brand_key", right, "alias_key", scorer="token_set")
    guard = (shared_token_count(F.col("key"), F.col("match")) >= 2) | (token_jaccard(F.col("key"), F.col("match")) >= 0.5)
    score = F.floor("score").cast("int")
    return best.select(
        F.col("key").alias("brand_key"),
        F.col("match").alias("best_alias_key"),
        score.alias("score"),
        F.when(F.col("match").isNotNull(), guard).otherwise(F.lit(False)).alias("guard_ok"),
        (F.col("match").isNotNull() & (score >= F.lit(threshold)) & F.coalesce(guard, F.lit(False))).alias("accepted"),
    )


# ---------------------------------------------------------------- master updates


def _first_by(df: DataFrame, key: str, order: list[Column], cols: list[str]) -> DataFrame:
    row = F.struct(*cols)
    return df.groupBy(key).agg(F.min_by(row, F.struct(*order)).alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def learn_into_master(mapping: DataFrame, master_df: DataFrame, learn_mode: str = "fuzzy") -> DataFrame:
    """Fold accepted single-field matches into the master as aliases.

    ``learn_mode`` is 'fuzzy', 'exact' or 'all'. Per alias key the row sorting first by
    advertiser, clean brand and alias (nulls last) is kept, so a learned row can
    displace an existing one.
    """
    types = {"fuzzy": ["fuzzy"], "exact": ["exact"], "all": ["exact", "fuzzy"]}[learn_mode]
    learned = mapping.where((F.col("decision") == "accepted") & F.col("match_type").isin(types)).select(
        F.col("raw_name").alias("alias"), "clean_brand", "advertiser"
    )
    rows = learned.unionByName(master_df.select("alias", "clean_brand", "advertiser"))
    rows = rows.withColumn("alias_key", T.company_name_key(F.col("alias"))).where(F.col("alias_key") != "")
    order = [F.col("advertiser").isNull(), F.col("advertiser"), F.col("clean_brand").isNull(), F.col("clean_brand"),
             F.col("alias").isNull(), F.col("alias")]
    return _first_by(rows, "alias_key", order, ["alias", "clean_brand", "advertiser"])


def brand_master_learn_by_mode(spark: SparkSession, base_dir: str, learn_mode: str = "fuzzy") -> DataFrame:
    mapping = brand_match_single_field(spark, base_dir)
    return learn_into_master(mapping, master(spark, base_dir), learn_mode)


def add_new_aliases(mapping: DataFrame, master_df: DataFrame) -> DataFrame:
    """Append aliases first seen by the cascade; existing master rows always win."""
    existing = (
        master_df.withColumn("alias_key", T.company_name_key(F.col("alias")))
        .where(F.col("alias_key") != "")
    )
    existing = _first_by(existing, "alias_key", [F.col("row_ord")], ["alias", "clean_brand", "advertiser"]).withColumn(
        "is_new", F.lit(False)
    )
    cand = (
        mapping.where((F.col("decision") == "accepted") & (F.col("match_scope") == "brand"))
        .select(T.strip_ws(F.col("source_brand")).alias("alias"), "clean_brand", "advertiser", "brand_key")
        .withColumn("alias_key", T.company_name_key(F.col("alias")))
        .where(F.col("alias_key") != "")
    )
    cand = _first_by(cand, "alias_key", [F.col("brand_key")], ["alias", "clean_brand", "advertiser"])
    added = cand.join(existing.select("alias_key"), "alias_key", "left_anti").withColumn("is_new", F.lit(True))
    return existing.unionByName(added)


def brand_master_add_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_new_aliases(brand_match_cascade(spark, base_dir), master(spark, base_dir))


# ---------------------------------------------------------------- review pool and clusters


def review_pool(mapping: DataFrame, f: DataFrame) -> DataFrame:
    """Unmatched brands plus placeholder feed rows, keyed with the clustering key.

    ``_pool_ord`` orders the entries: unmatched by brand key first, then placeholder rows
    by (obs_id, loaded_at).
    """
    unmatched = mapping.where(F.col("decision") == "review").select(
        "source_advertiser", "source_brand", F.col("n").cast("bigint").alias("n"), F.lit("unmatched").alias("origin"),
        F.struct(F.lit(0).alias("o"), F.col("brand_key").alias("k"), F.lit(None).cast("bigint").alias("id"),
                 F.lit(None).cast("timestamp").alias("t")).alias("_pool_ord"),
    )
    ph = T.is_placeholder
    placeholder = f.where(ph(F.col("source_brand")) | ph(F.col("raw_brand")) | ph(F.col("curated_brand"))).select(
        "source_advertiser",
        T.first_non_blank(F.col("source_brand"), F.col("raw_brand"), F.col("curated_brand")).alias("source_brand"),
        F.lit(1).cast("bigint").alias("n"),
        F.lit("placeholder").alias("origin"),
        F.struct(F.lit(1).alias("o"), F.lit(None).cast("string").alias("k"), F.col("obs_id").alias("id"),
                 F.col("loaded_at").alias("t")).alias("_pool_ord"),
    )
    pool = unmatched.unionByName(placeholder).withColumn("key", T.cluster_name_key(F.col("source_brand")))
    return pool.where(F.col("key") != "")


def brand_review_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    pool = review_pool(brand_match_cascade(spark, base_dir), feed(spark, base_dir))
    return pool.select("source_advertiser", "source_brand", "n", "origin", "key")


def pool_nodes(pool: DataFrame) -> DataFrame:
    """One row per pool key: total count and the name of its first pool entry."""
    return pool.groupBy("key").agg(
        F.sum("n").cast("bigint").alias("total"), F.min_by("source_brand", "_pool_ord").alias("name")
    )


def greedy_clusters(nodes: DataFrame, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Leader per key (walk order: total descending, key ascending) and the leader's rank."""
    nodes = cut_lineage(nodes)
    edges = fuzzy.pairs_above(nodes, "key", threshold, scorer="token_set")
    order = F.struct((-F.col("total")).alias("t"), F.col("key").alias("k"))
    assigned = greedy_leaders(nodes, "key", order, edges)
    ranks = global_positions(nodes.select("key", "total"), [F.col("total").desc(), F.col("key").asc()], "rank")
    return (
        nodes.join(assigned, "key")
        .join(ranks.select(F.col("key").alias("leader"), F.col("rank").alias("leader_rank")), "leader")
        .select("key", "total", "leader", F.col("leader_rank").cast("bigint"), *[c for c in nodes.columns if c not in ("key", "total")])
    )


def brand_similarity_pairs(spark: SparkSession, base_dir: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """The similarity graph over review-pool keys: every pair at or above the threshold."""
    keys = brand_review_pool(spark, base_dir).select("key").distinct()
    return fuzzy.pairs_above(keys, "key", threshold, scorer="token_set")


def brand_greedy_clusters(spark: SparkSession, base_dir: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    pool = review_pool(brand_match_cascade(spark, base_dir), feed(spark, base_dir))
    return greedy_clusters(pool_nodes(pool), threshold).select("key", "total", "leader", "leader_rank")


def cluster_labels(clusters: DataFrame, min_share: float = 0.6, max_core_tokens: int = 3) -> DataFrame:
    """Label and suggestion per cluster leader.

    Label: tokens shared by every member key, minus placeholder tokens; else tokens in at
    least ``min_share`` of the members, the ``max_core_tokens`` with the largest
    total-weighted frequency; sorted, joined and title-cased; else the leader's name.
    Suggestion: the name of the member with the largest total (ties: earlier in order).
    All of it is grouped aggregation; no member list is collected.
    """
    members = clusters.select("leader", "key", "total", "name")
    size = members.groupBy("leader").agg(F.count(F.lit(1)).alias("m"))
    toks = (
        members.select("leader", "key", "total", F.explode(token_array(F.col("key"))).alias("token"))
        .where(~F.col("token").isin(list(T.PLACEHOLDER_TOKENS)))
        .groupBy("leader", "token")
        .agg(F.count(F.lit(1)).alias("appear"), F.sum("total").alias("freq"))
        .join(size, "leader")
    )
    core = toks.where(F.col("appear") == F.col("m")).groupBy("leader").agg(
        F.array_join(F.array_sort(F.collect_list("token")), " ").alias("core")
    )
    w = Window.partitionBy("leader").orderBy(F.col("freq").desc(), F.col("token"))
    major = (
        toks.where(F.col("appear") / F.col("m") >= F.lit(min_share))
        .withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= max_core_tokens)
        .groupBy("leader")
        .agg(F.array_join(F.array_sort(F.collect_list("token")), " ").alias("major"))
    )
    leader_name = members.where(F.col("key") == F.col("leader")).select("leader", F.col("name").alias("leader_name"))
    top = members.groupBy("leader").agg(
        F.min_by("name", F.struct((-F.col("total")).alias("t"), F.col("key").alias("k"))).alias("top_name")
    )
    return (
        size.join(core, "leader", "left").join(major, "leader", "left").join(leader_name, "leader", "left").join(top, "leader", "left")
        .select(
            "leader",
            T.python_title(F.coalesce(F.col("core"), F.col("major"), F.col("leader_name"))).alias("label"),
            T.python_title(F.col("top_name")).alias("suggestion"),
        )
    )


def brand_review_clusters(spark: SparkSession, base_dir: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Review-pool names grouped into greedy clusters, with a label and a suggested name."""
    pool = cut_lineage(review_pool(brand_match_cascade(spark, base_dir), feed(spark, base_dir)))
    clusters = greedy_clusters(pool_nodes(pool), threshold)
    labels = cluster_labels(clusters)
    return (
        pool.join(clusters.select("key", "leader"), "key")
        .join(labels, "leader")
        .select("source_advertiser", "source_brand", "key", F.col("leader").alias("cluster_leader"), "label", "suggestion")
        .distinct()
    )


def brand_alias_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alias keys of the master that point to more than one clean-brand key.

    Matching keeps the first row of such a key, so the other clean brands can never be
    reached through it; curators review these before a matching run.
    """
    m = master(spark, base_dir).select(
        T.company_name_key(F.col("alias")).alias("alias_key"),
        T.company_name_key(F.col("clean_brand")).alias("clean_key"),
        "row_ord", "clean_brand",
    ).where((F.col("alias_key") != "") & (F.col("clean_key") != ""))
    per_key = m.groupBy("alias_key").agg(
        F.count_distinct("clean_key").alias("clean_brands"),
        F.count(F.lit(1)).alias("rows"),
        F.min_by("clean_brand", "row_ord").alias("kept_clean_brand"),
        F.array_sort(F.collect_set("clean_key")).alias("clean_keys"),
    )
    return per_key.where(F.col("clean_brands") > 1).select(
        "alias_key", F.col("clean_brands").cast("bigint"), F.col("rows").cast("bigint"), "kept_clean_brand", "clean_keys"
    )
