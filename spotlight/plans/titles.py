"""Title-ID mapping: give every catalog program and series its public title id.

The public title dimension (``titles`` + ``people``) is matched to the content catalog
(``program_catalog``) with exact multi-key equi-joins; what stays unmapped is resolved
by a three-source consensus over outside cross references (``xref_ids``), then by a
cascade of search providers whose logged hits (``resolver_calls``) are parsed into ids.
Every step is a join or a grouped aggregate over whole tables: no title list passes
through the driver and no per-row calls are made inside the plan.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotlight.functions import text as T
from spotlight.functions.similarity import indel_ratio
from spotlight.session import cut_lineage, ensure_checkpoint_dir
from spotlight.sources import read_table

DIMENSION_TYPES = ("movie", "tvMovie", "tvSpecial", "short", "tvShort", "tvSeries", "tvMiniSeries")
# Preferred and fallback title types per catalog class.
PROGRAM_TYPES = {
    "movie": (("movie", "tvMovie", "tvSpecial"), ("short", "tvShort")),
    "short-form": (("short", "tvShort", "tvSpecial"), ("movie", "tvMovie")),
}
SERIES_TYPES = ("tvSeries", "tvMiniSeries")
SEARCH_SERVICES = ("search_a", "search_b")
DEFAULT_CASCADE = ("search_a", "search_b")
STAGE_LOOKUPS = "case_key string, title_id string, stage int"
# Folded titles less alike than this are taken for different ones.
AUDIT_RATIO = 80.0

# Search terms added after a listing's own type label, keyed by the upper-cased label.
TYPE_SYNONYMS = {
    "SERIE": ["tv series", "series"],
    "TV SERIES": ["tv series", "series"],
    "MINISERIE": ["miniseries"],
    "EPISODIO": ["tv episode", "episode"],
    "PELICULA": ["feature film", "movie"],
    "FILM": ["feature film", "movie"],
    "DOCUMENTAL": ["documentary"],
}
# Tail of the last, comma-joined lookup query.
QUERY_TAIL = ", IMDB"

TITLE_ID_IN_URL = r"/title/(tt[0-9]{7,})(?:[/?#]|$)"
EPISODE_SCHEMA = "episodeNumber int, seasonNumber int, seriesTitleId string"


# ---------------------------------------------------------------- column helpers


def episode_fields(col: Column) -> Column:
    """Struct (episode_number, season_number, series_title_id); fields null on bad JSON."""
    e = F.from_json(col, EPISODE_SCHEMA)
    return F.struct(
        e.getField("episodeNumber").alias("episode_number"),
        e.getField("seasonNumber").alias("season_number"),
        e.getField("seriesTitleId").alias("series_title_id"),
    )


def first_cast_id(col: Column) -> Column:
    """nameId of the first cast element; null for empty, null or invalid JSON."""
    return F.try_element_at(F.from_json(col, "array<struct<nameId:string>>"), F.lit(1)).getField("nameId")


def json_list_first(col: Column) -> Column:
    return F.try_element_at(F.from_json(col, "array<string>"), F.lit(1))


def json_list_text(col: Column) -> Column:
    """JSON string list as 'a,b,c'; null when null or invalid."""
    return F.array_join(F.from_json(col, "array<string>"), ",")


def url_title_id(col: Column) -> Column:
    """Public title id of a hit URL: a 'tt' + 7 or more digits path segment after '/title/'."""
    return F.nullif(F.regexp_extract(col, TITLE_ID_IN_URL, 1), F.lit(""))


def case_key(title: Column, year_text: Column) -> Column:
    """Search case 'title|year'; null when either part is null."""
    return F.concat(T.strip_ws(title), F.lit("|"), year_text)


# ---------------------------------------------------------------- readers


def titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "titles")


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "program_catalog")


def platform_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "platform_titles")


def search_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "resolver_calls").where(F.col("service").isin(*SEARCH_SERVICES))


# ---------------------------------------------------------------- title dimension


def title_json_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of the JSON columns of the title dimension, null on bad JSON."""
    t = titles(spark, base_dir)
    return t.select(
        "title_id",
        episode_fields(F.col("episode_info")).alias("e"),
        first_cast_id(F.col("cast_members")).alias("lead_name_id"),
        json_list_first(F.col("genres")).alias("first_genre"),
        json_list_text(F.col("genres")).alias("genre_list"),
        json_list_text(F.col("countries")).alias("country_list"),
    ).select(
        "title_id", "e.episode_number", "e.season_number", "e.series_title_id",
        "lead_name_id", "first_genre", "genre_list", "country_list",
    )


def title_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remapped ids, episode fields and the lead actor's name of every matchable title."""
    t = titles(spark, base_dir).where(F.col("title_type").isin(*DIMENSION_TYPES))
    people = read_table(spark, base_dir, "people").select(
        F.col("name_id").alias("lead_name_id"), F.col("name").alias("lead_name")
    )
    return (
        t.select(
            F.coalesce("remapped_to", "title_id").alias("title_id_out"),
            "title_type",
            "original_title",
            "year",
            episode_fields(F.col("episode_info")).alias("e"),
            first_cast_id(F.col("cast_members")).alias("lead_name_id"),
        )
        .join(people, "lead_name_id")
        .select(
            "title_id_out", "title_type", "original_title", "year",
            "e.episode_number", "e.season_number", "e.series_title_id", "lead_name_id", "lead_name",
        )
        .distinct()
    )


# ---------------------------------------------------------------- exact matches


def _match_keys(dim: DataFrame) -> DataFrame:
    return dim.select(
        F.col("original_title").alias("_t"), F.col("year").alias("_y"), F.col("lead_name").alias("_a"),
        "title_type", "title_id_out",
    )


def match_programs(cat: DataFrame, dim: DataFrame) -> DataFrame:
    """Movies and shorts matched on exact title, year and lead actor; preferred types first."""
    types = sorted({t for pref, fb in PROGRAM_TYPES.values() for t in pref + fb})
    d = _match_keys(dim.where(F.col("title_type").isin(*types)))
    c = cat.where(F.col("content_class").isin(*PROGRAM_TYPES)).select(
        "program_id", "series_id", "content_class",
        F.col("program_title").alias("_t"), F.col("release_year").alias("_y"), F.col("main_actor").alias("_a"),
    )
    tier = None
    for cls, (pref, fb) in PROGRAM_TYPES.items():
        in_class = F.col("content_class") == cls
        expr = F.when(in_class & F.col("title_type").isin(*pref), 1).when(in_class & F.col("title_type").isin(*fb), 2)
        tier = expr if tier is None else F.coalesce(tier, expr)
    hits = c.join(d, ["_t", "_y", "_a"]).withColumn("_tier", tier).where(F.col("_tier").isNotNull())
    best = F.min("_tier").over(Window.partitionBy("program_id"))
    return (
        hits.withColumn("_best", best)
        .where(F.col("_tier") == F.col("_best"))
        .select("program_id", "series_id", F.col("title_id_out").alias("title_id"))
        .distinct()
    )


def match_series(cat: DataFrame, dim: DataFrame) -> DataFrame:
    """Series matched through their season 1 episode 1 row; the smallest title id wins."""
    d = _match_keys(dim.where(F.col("title_type").isin(*SERIES_TYPES)))
    c = cat.where(
        (F.col("content_class") == "series") & (F.col("season_number") == 1) & (F.col("episode_number") == 1)
    ).select(
        "program_id", "series_id",
        F.col("series_title").alias("_t"), F.col("release_year").alias("_y"), F.col("main_actor").alias("_a"),
    )
    return c.join(d, ["_t", "_y", "_a"]).groupBy("program_id", "series_id").agg(
        F.min("title_id_out").alias("series_title_id")
    )


def title_match_programs(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_programs(catalog(spark, base_dir), title_dimension(spark, base_dir))


def title_match_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_series(catalog(spark, base_dir), title_dimension(spark, base_dir))


def residual(cat: DataFrame, programs: DataFrame) -> DataFrame:
    """Catalog rows without a program-level id (matched series stay: they carry none)."""
    return cat.join(programs.select("program_id").distinct(), "program_id", "left_anti").select(
        "program_id", "series_id", "content_class", "program_xref", "season_xref", "series_xref"
    )


def title_mapping_residual(spark: SparkSession, base_dir: str) -> DataFrame:
    return residual(catalog(spark, base_dir), title_match_programs(spark, base_dir))


# ---------------------------------------------------------------- consensus of outside sources


def consensus(rest: DataFrame, xref: DataFrame) -> DataFrame:
    """Ids named identically by all three sources, per residual row and level.

    Two sources of three are not enough. See ``claimed_ids`` for how they name a row.
    """
    lv = F.struct
    levels = rest.select(
        "program_id",
        "series_id",
        F.explode(
            F.when(
                F.col("content_class") == "series",
                F.array(
                    lv(F.lit("series").alias("level"), F.col("series_id").alias("ref"), F.col("series_xref").alias("key")),
                    lv(F.lit("season").alias("level"), F.col("series_id").alias("ref"), F.col("season_xref").alias("key")),
                ),
            ).otherwise(
                F.array(lv(F.lit("program").alias("level"), F.col("program_id").alias("ref"), F.col("program_xref").alias("key")))
            )
        ).alias("l"),
    ).select("program_id", "series_id", "l.level", "l.ref", "l.key")
    agreed = claimed_ids(levels, xref).groupBy("program_id", "series_id", "level", "title_id").agg(
        F.count(F.lit(1)).alias("sources")
    )
    return agreed.where(F.col("sources") == len(XREF_KEYS)).drop("sources")


#: The columns in which each outside source may name an item: by its own id, or by a key of its level.
XREF_KEYS = {"a": ("ref_id",), "b": ("product_id", "group_number", "product_number"), "c": ("product_id",)}


def claimed_ids(levels: DataFrame, xref: DataFrame) -> DataFrame:
    """The title ids that each outside source gives a row, once: program_id, series_id, level, source, title_id.

    ``levels`` has the row's ``ref``, which source a uses, and its ``key``, which the others use.
    All of a source's columns become rows of one equi-join.
    """
    names = [F.struct(F.lit(s).alias("source"), F.col("ref" if s == "a" else "key").cast("string").alias("name")) for s in XREF_KEYS]
    asked = levels.select("program_id", "series_id", "level", F.explode(F.array(*names)).alias("n")).select(
        "program_id", "series_id", "level", "n.source", "n.name"
    )
    own = F.when(F.lit(False), F.array().cast("array<string>"))
    for source, columns in XREF_KEYS.items():
        own = own.when(F.col("source") == source, F.array(*(F.col(c).cast("string") for c in columns)))
    given = xref.where(F.col("title_id").isNotNull()).select("source", F.explode(own).alias("name"), "title_id").where(
        F.col("name").isNotNull()
    )
    return asked.join(given.distinct(), ["source", "name"]).select(
        "program_id", "series_id", "level", "source", "title_id"
    ).distinct()


def title_id_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    rest = title_mapping_residual(spark, base_dir)
    return consensus(rest, read_table(spark, base_dir, "xref_ids"))


def consolidate(cat: DataFrame, programs: DataFrame, series: DataFrame, agreed: DataFrame) -> DataFrame:
    """One program-level and one series-level id per catalog row."""
    prog_ids = programs.select("program_id", "series_id", "title_id").unionByName(
        agreed.where(F.col("level") == "program").select("program_id", "series_id", "title_id")
    )
    owner = F.min("program_id").over(Window.partitionBy("series_id", "title_id"))
    prog_ids = prog_ids.withColumn("_owner", owner).where(F.col("program_id") == F.col("_owner"))
    per_program = prog_ids.groupBy("program_id").agg(F.min("title_id").alias("program_title_id"))
    series_ids = (
        series.select("series_id", F.col("series_title_id").alias("title_id"))
        .unionByName(agreed.where(F.col("level") == "series").select("series_id", "title_id"))
        .where(F.col("series_id").isNotNull())
        .groupBy("series_id")
        .agg(F.min("title_id").alias("series_title_id"))
    )
    return (
        cat.select("program_id", "series_id")
        .join(per_program, "program_id", "left")
        .join(series_ids, "series_id", "left")
        .where(F.col("program_title_id").isNotNull() | F.col("series_title_id").isNotNull())
        .select("program_id", "series_id", "program_title_id", "series_title_id")
    )


def title_id_consolidate(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = catalog(spark, base_dir)
    dim = title_dimension(spark, base_dir)
    programs = cut_lineage(match_programs(cat, dim))
    agreed = consensus(residual(cat, programs), read_table(spark, base_dir, "xref_ids"))
    return consolidate(cat, programs, match_series(cat, dim), agreed)


# ---------------------------------------------------------------- published mapping

MAPPING_COLUMNS = (
    "program_id", "series_id", "content_class", "is_animated", "full_title", "release_year",
    "original_language", "country", "main_actor", "title_id",
)


def mapping(cat: DataFrame, ids: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """One row per movie or short and one per series (its season 1 episode 1 row)."""
    programs = (
        cat.where(F.col("content_class").isin(*PROGRAM_TYPES))
        .join(ids.select("program_id", "program_title_id"), "program_id", "left")
        .select(*[F.col(c) for c in MAPPING_COLUMNS[:4]], F.col("program_title").alias("full_title"),
                "release_year", "original_language", "country", "main_actor",
                F.col("program_title_id").alias("title_id"))
    )
    first_eps = cat.where(
        (F.col("content_class") == "series") & (F.col("season_number") == 1) & (F.col("episode_number") == 1)
        & F.col("series_id").isNotNull()
    )
    cols = ["content_class", "is_animated", "series_title", "release_year", "original_language", "country", "main_actor"]
    one_per_series = first_eps.groupBy("series_id").agg(
        F.min_by(F.struct(*cols), F.col("program_id")).alias("r")
    ).select("series_id", "r.*")
    series_ids = ids.where(F.col("series_title_id").isNotNull()).groupBy("series_id").agg(
        F.min("series_title_id").alias("title_id")
    )
    series = one_per_series.join(series_ids, "series_id", "left")
    if overrides is not None:
        o = overrides.select("series_id", F.col("title").alias("_o_title"), F.col("suppress_id").alias("_o_suppress"))
        series = (
            series.join(o, "series_id", "left")
            .withColumn("series_title", F.coalesce("_o_title", "series_title"))
            .withColumn("title_id", F.when(F.coalesce("_o_suppress", F.lit(False)), F.lit(None)).otherwise(F.col("title_id")))
            .drop("_o_title", "_o_suppress")
        )
    series = series.select(
        F.lit(None).cast("string").alias("program_id"), "series_id", "content_class", "is_animated",
        F.col("series_title").alias("full_title"), "release_year", "original_language", "country", "main_actor",
        "title_id",
    )
    return programs.unionByName(series)


def title_id_mapping(spark: SparkSession, base_dir: str, overrides: Sequence[tuple] | DataFrame | None = None) -> DataFrame:
    """Every catalog item with its public title id (null when unmapped)."""
    cat = catalog(spark, base_dir)
    if overrides is not None and not isinstance(overrides, DataFrame):
        overrides = spark.createDataFrame(list(overrides), "series_id string, title string, suppress_id boolean")
    return mapping(cat, title_id_consolidate(spark, base_dir), overrides)


def publish_mapping(df: DataFrame, destinations: Sequence[str], snapshot_root: str, run_date: dt.date | None = None) -> None:
    """Overwrite the mapping table at every destination and keep a dated snapshot copy.

    The mapping is computed once into the first destination; the other copies and the
    snapshot are written from that table, not recomputed from the sources.
    """
    run_date = run_date or dt.date.today()
    first, *rest = destinations
    df.write.mode("overwrite").parquet(first)
    saved = df.sparkSession.read.parquet(first)
    for path in rest:
        saved.write.mode("overwrite").parquet(path)
    saved.write.mode("overwrite").parquet(os.path.join(snapshot_root, f"snapshot_date={run_date.isoformat()}"))


# ---------------------------------------------------------------- search hits and backfill


def url_title_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_calls(spark, base_dir).select("call_id", "body", url_title_id(F.col("body")).alias("title_id"))


def hits_by_case(calls: DataFrame) -> DataFrame:
    """Per (case_key, service): the id of the best-ranked successful hit that has one.

    Missing ranks sort last; hits logged at the same ranks are decided by the smaller id,
    so reruns agree.
    """
    ok = (F.col("status") == 200) & F.col("_id").isNotNull()
    rank = F.when(ok, F.struct(
        F.col("query_rank").isNull(), "query_rank", F.col("hit_rank").isNull(), "hit_rank", "_id"
    ))
    best = F.min_by(F.struct(F.col("_id").alias("title_id"), "query_rank", "hit_rank"), rank)
    return (
        calls.where(F.col("case_key").isNotNull())
        .withColumn("_id", url_title_id(F.col("body")))
        .groupBy("case_key", "service")
        .agg(best.alias("b"))
        .select("case_key", "service", "b.title_id", "b.query_rank", "b.hit_rank")
    )


def title_id_from_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return hits_by_case(search_calls(spark, base_dir))


def resolve_cascade(rows: DataFrame, key_col: str, hits: DataFrame, order: Sequence[str] = DEFAULT_CASCADE,
                    id_col: str = "title_id", source_col: str = "source") -> DataFrame:
    """Fill null ``id_col`` from the first provider in ``order`` that has an id; ``source_col`` names it.

    Repeating a provider changes nothing. Rows without a key are dealt out by a hash of
    their values, so that the join does not send them all to one task.
    """
    first = first_hits(hits, order).select(F.col("case_key").alias("_probe"), F.struct("title_id", "service").alias("_hit"))
    spread = F.xxhash64(*[c for c in rows.columns if c != key_col]).cast("string")
    out = rows.withColumn("_probe", F.coalesce(F.col(key_col), spread)).join(first, "_probe", "left")
    fill = F.col(id_col).isNull() & F.col("_hit").isNotNull()
    return (
        out.withColumn(source_col, F.when(fill, F.col("_hit.service")).otherwise(F.col(source_col)))
        .withColumn(id_col, F.coalesce(F.col(id_col), F.col("_hit.title_id")))
        .drop("_probe", "_hit")
    )


def first_hits(hits: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per case, the id of the first provider in ``order`` that has one."""
    place = F.array_position(F.array(*map(F.lit, order)), F.col("service"))
    return (
        hits.where(F.col("title_id").isNotNull() & F.col("service").isin(*order))
        .groupBy("case_key")
        .agg(F.min_by(F.struct("title_id", "service"), place).alias("_first"))
        .select("case_key", "_first.*")
    )


def backfill(mapping_df: DataFrame, hits: DataFrame, order: Sequence[str] = DEFAULT_CASCADE) -> DataFrame:
    rows = mapping_df.withColumn(
        "_case", F.when(F.col("title_id").isNull(), case_key(F.col("full_title"), F.col("release_year").cast("string")))
    ).withColumn("source", F.when(F.col("title_id").isNotNull(), F.lit("mapping")))
    out = resolve_cascade(rows, "_case", hits, order)
    return out.withColumn("source", F.coalesce("source", F.lit("unresolved"))).drop("_case")


def title_id_backfill(spark: SparkSession, base_dir: str, order: Sequence[str] = DEFAULT_CASCADE) -> DataFrame:
    """Null ids of the published mapping filled through the search cascade."""
    out = backfill(title_id_mapping(spark, base_dir), title_id_from_hits(spark, base_dir), order)
    return out.select("program_id", "series_id", "full_title", "release_year", "title_id", "source")


def backfill_resumable(rows: DataFrame, key_col: str, hits: DataFrame, state_dir: str,
                       order: Sequence[str] = DEFAULT_CASCADE) -> DataFrame:
    """Cascade that saves each provider's results under ``state_dir`` and resumes from them.

    Each provider looks up only the keys without a saved id and appends what it finds. A
    rerun therefore repeats no resolved lookup, and it looks up keys that arrived since.
    """
    spark = rows.sparkSession
    state = os.path.join(state_dir, "resolved")
    schema = f"`{key_col}` string, title_id string, source string"
    spark.createDataFrame([], schema).write.mode("append").parquet(state)  # a first run has a table to read, too
    keys = rows.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    for provider in dict.fromkeys(order):
        todo = keys.join(spark.read.schema(schema).parquet(state), key_col, "left_anti")
        found = hits.where((F.col("service") == provider) & F.col("title_id").isNotNull()).select(
            F.col("case_key").alias(key_col), "title_id", F.lit(provider).alias("source")
        )
        todo.join(found, key_col).write.mode("append").parquet(state)
    return rows.drop("title_id", "source").join(spark.read.schema(schema).parquet(state), key_col, "left")


def search_stage(cases: DataFrame, hits: DataFrame, provider: str, stage: int, state: str) -> None:
    """Look up the ``cases`` without a saved id at one provider, and save what came of it.

    ``state`` is a table of all lookups so far: case_key, title_id (null if nothing was found) and
    stage. Rows are only added, so a saved id never changes, and a stage that runs again looks up
    just the cases that it has not seen.
    """
    spark = cases.sparkSession
    spark.createDataFrame([], STAGE_LOOKUPS).write.mode("append").parquet(state)  # a first run has a table to read, too
    done = spark.read.schema(STAGE_LOOKUPS).parquet(state).where(F.col("title_id").isNotNull() | (F.col("stage") == stage))
    found = hits.where(F.col("service") == provider).select("case_key", "title_id")
    (
        cases.select("case_key")
        .join(done.select("case_key"), "case_key", "left_anti")
        .join(found, "case_key", "left")
        .select("case_key", "title_id", F.lit(stage).alias("stage"))
        .write.mode("append").parquet(state)
    )


def stage_results(spark: SparkSession, state: str) -> DataFrame:
    """Per case: its saved id, the stage that found it, and how many stages looked it up."""
    return (
        spark.read.schema(STAGE_LOOKUPS).parquet(state)
        .groupBy("case_key")
        .agg(
            F.max("title_id").alias("title_id"),
            F.max(F.when(F.col("title_id").isNotNull(), F.col("stage"))).alias("stage"),
            F.count(F.lit(1)).cast("int").alias("lookups"),
        )
    )


def title_backfill_resume(
    spark: SparkSession, base_dir: str, stopped: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    state: str | None = None,
) -> DataFrame:
    """Replay a search for missing title ids that ``stopped`` after its first two stages.

    The first run knew the movies and the calls sent until then. The restart goes on with the
    saved results, takes in the other items and all later calls, and asks both providers again.
    """
    state = state or f"{ensure_checkpoint_dir(spark)}/title-lookups-{uuid4().hex}"
    missing = title_id_mapping(spark, base_dir).where(F.col("title_id").isNull())
    case = case_key(F.col("full_title"), F.col("release_year").cast("string")).alias("case_key")
    cases = cut_lineage(
        missing.select(case, "content_class").where(F.col("case_key").isNotNull())
        .groupBy("case_key").agg(F.bool_or(F.col("content_class") == "movie").alias("is_movie"))
    )
    calls = search_calls(spark, base_dir)
    runs = [(cases.where("is_movie"), calls.where(F.col("sent_at") < F.lit(stopped))), (cases, calls)]
    for run, (known, sent) in enumerate(runs):
        hits = cut_lineage(hits_by_case(sent))
        for place, provider in enumerate(DEFAULT_CASCADE, 1):
            search_stage(known, hits, provider, run * len(DEFAULT_CASCADE) + place, state)
    return stage_results(spark, state)


# ---------------------------------------------------------------- audit


def audit(items: DataFrame, known: DataFrame) -> DataFrame:
    """The ``items`` whose title id looks wrong beside its own row in ``known``, with every reason.

    A missing year or title proves nothing and passes. Remaps are not followed: an id that was
    merged into another one is itself a problem.
    """
    shared = items.groupBy("title_id").agg((F.count(F.lit(1)) > 1).alias("_shared"))
    details = known.select("title_id", "original_title", "title_type", "year", "remapped_to", F.lit(True).alias("_known"))
    rows = items.join(shared, "title_id").join(details, "title_id", "left")
    films = sorted({kind for kinds in PROGRAM_TYPES.values() for group in kinds for kind in group})
    fits = F.when(F.col("content_class") == "series", F.col("title_type").isin(*SERIES_TYPES)).otherwise(F.col("title_type").isin(*films))
    alike = indel_ratio(T.accent_folded_key(F.col("full_title")), T.accent_folded_key(F.col("original_title")))
    checks = {
        "unknown": F.col("_known").isNull(),
        "merged": F.col("remapped_to").isNotNull(),
        "type": ~fits,
        "year": F.abs(F.col("release_year") - F.col("year")) > 1,
        "title": alike < AUDIT_RATIO,
        "shared": F.col("_shared"),
    }
    problems = F.concat_ws(", ", *(F.when(failed, name) for name, failed in checks.items()))
    return rows.withColumn("problems", problems).where(F.col("problems") != "").select(
        "program_id", "series_id", "content_class", "full_title", "release_year", "title_id",
        "original_title", "title_type", "year", "problems",
    )


def title_mapping_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doubtful ids of the finished mapping, for reviewers to correct or suppress."""
    items = backfill(title_id_mapping(spark, base_dir), title_id_from_hits(spark, base_dir))
    return audit(cut_lineage(items.where(F.col("title_id").isNotNull())), titles(spark, base_dir))


# ---------------------------------------------------------------- refresh and coverage


def refresh(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Existing rows unchanged plus fresh rows new on program id or series id, each once."""
    cols = ["program_id", "series_id", "content_class", "full_title", "title_id"]
    old_p = existing.select(F.col("program_id").alias("_p")).where(F.col("_p").isNotNull()).distinct()
    old_s = existing.select(F.col("series_id").alias("_s")).where(F.col("_s").isNotNull()).distinct()
    f = (
        fresh.select(*cols)
        .join(old_p, F.col("program_id") == F.col("_p"), "left")
        .join(old_s, F.col("series_id") == F.col("_s"), "left")
    )
    new = f.where(
        (F.col("program_id").isNotNull() & F.col("_p").isNull()) | (F.col("series_id").isNotNull() & F.col("_s").isNull())
    ).select(*cols)
    return existing.select(*cols).withColumn("is_added", F.lit(False)).unionByName(new.withColumn("is_added", F.lit(True)))


def refresh_counts(refreshed: DataFrame) -> DataFrame:
    """New program ids and new series ids added by a refresh (one row)."""
    added = refreshed.where("is_added")
    old = refreshed.where(~F.col("is_added"))
    new_p = added.select("program_id").where(F.col("program_id").isNotNull()).distinct().join(
        old.select("program_id"), "program_id", "left_anti")
    new_s = added.select("series_id").where(F.col("series_id").isNotNull()).distinct().join(
        old.select("series_id"), "series_id", "left_anti")
    keys = new_p.select(F.lit("program").alias("k")).unionByName(new_s.select(F.lit("series").alias("k")))
    return keys.agg(
        F.count_if(F.col("k") == "program").alias("new_program_ids"),
        F.count_if(F.col("k") == "series").alias("new_series_ids"),
    )


def _row_key_even(df: DataFrame) -> Column:
    k = F.coalesce("program_id", "series_id")
    return F.substring(k, -1, 1).isin("0", "2", "4", "6", "8")


def title_mapping_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert-only refresh; an older run is stood in by the mapping rows with an even row key."""
    m = title_id_mapping(spark, base_dir)
    existing = m.where(_row_key_even(m))
    fresh = backfill(m, title_id_from_hits(spark, base_dir))
    return refresh(existing, fresh)


def append_refresh(spark: SparkSession, table_path: str, fresh: DataFrame) -> DataFrame:
    """Append to the saved mapping at ``table_path`` only the fresh rows new on either key.

    Restart-safe: rows already appended by an interrupted run are existing rows on the
    rerun, so nothing is appended twice.
    """
    existing = spark.read.parquet(table_path)
    added = refresh(existing.drop("is_added") if "is_added" in existing.columns else existing, fresh).where("is_added")
    added.write.mode("append").parquet(table_path)
    return added


def title_mapping_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    m = title_id_mapping(spark, base_dir)
    b = backfill(m, title_id_from_hits(spark, base_dir))
    return (
        b.groupBy("content_class")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.col("source") == "mapping").alias("mapped"),
            F.count(F.col("title_id")).alias("backfilled"),
        )
        .select(
            "content_class", F.col("items").cast("bigint"), F.col("mapped").cast("bigint"),
            F.col("backfilled").cast("bigint"),
            (F.col("mapped") / F.col("items")).alias("share_mapped"),
            (F.col("backfilled") / F.col("items")).alias("share_backfilled"),
        )
    )


def first_episodes(cat: DataFrame) -> DataFrame:
    """The season 1 episode 1 row that stands for each series."""
    rows = cat.where(
        (F.col("content_class") == "series") & (F.col("season_number") == 1) & (F.col("episode_number") == 1)
        & F.col("series_id").isNotNull()
    )
    return rows.groupBy("series_id").agg(F.min_by("series_xref", "program_id").alias("key"))


def review_candidates(items: DataFrame, cat: DataFrame, xref: DataFrame, known: DataFrame) -> DataFrame:
    """The ids that outside sources claim for ``items`` without one, most votes first.

    Items are programs by program_id, or series with a null program_id. An item without
    candidates keeps one row.
    """
    level = lambda name: F.lit(name).alias("level")
    programs = cat.select("program_id", F.col("program_xref").alias("key"))
    levels = (
        items.where(F.col("program_id").isNotNull())
        .join(programs, "program_id")
        .select("program_id", "series_id", level("program"), F.col("program_id").alias("ref"), "key")
        .unionByName(
            items.where(F.col("program_id").isNull())
            .join(first_episodes(cat), "series_id")
            .select("program_id", "series_id", level("series"), F.col("series_id").alias("ref"), "key")
        )
    )
    votes = claimed_ids(levels, xref.where(F.col("title_id") != "ERROR")).withColumn("item", F.coalesce("program_id", "series_id"))
    votes = votes.groupBy("level", "item", F.col("title_id").alias("candidate_id")).agg(F.count(F.lit(1)).cast("int").alias("votes"))
    place = F.row_number().over(Window.partitionBy("level", "item").orderBy(F.desc("votes"), "candidate_id"))
    details = known.select(
        F.col("title_id").alias("candidate_id"), F.col("original_title").alias("candidate_title"),
        F.col("title_type").alias("candidate_type"), F.col("year").alias("candidate_year"),
    )
    named = votes.withColumn("rank", place).join(details, "candidate_id", "left")
    kind = F.when(F.col("program_id").isNotNull(), "program").otherwise("series")
    rows = items.withColumns({"level": kind, "item": F.coalesce("program_id", "series_id")}).join(named, ["level", "item"], "left")
    return rows.select(
        "program_id", "series_id", "full_title", "release_year", "candidate_id", F.coalesce("votes", F.lit(0)).alias("votes"),
        "rank", "candidate_title", "candidate_type", "candidate_year",
    )


def title_review_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claimed ids for every catalog item that still lacks one, for reviewers to choose from."""
    items = title_id_backfill(spark, base_dir).where(F.col("source") == "unresolved")
    return review_candidates(
        cut_lineage(items), catalog(spark, base_dir), read_table(spark, base_dir, "xref_ids"), titles(spark, base_dir)
    )


# ---------------------------------------------------------------- platform listings


def platform_presence(items: DataFrame, listings: DataFrame, found: DataFrame, known: DataFrame) -> DataFrame:
    """Per item and platform: how often it is listed, first and last.

    A listing without a title id takes the one ``found`` for its title, season, release_year and
    title_type. It belongs to the items of its id and of the id that ``known`` remaps it to.
    """
    same = ["title", "season", "release_year", "title_type"]
    listed = listings.groupBy("title_id", *same, "platform").agg(
        F.count(F.lit(1)).alias("n"), F.min("data_date").alias("first"), F.max("data_date").alias("last")
    )
    digest = lambda: F.to_json(F.struct(*same), {"ignoreNullFields": "false"})
    ids = found.where(F.col("title_id").isNotNull()).select(digest().alias("_same"), F.col("title_id").alias("_found")).distinct()
    nameless = listed.where(F.col("title_id").isNull()).withColumn("_same", digest()).join(ids, "_same")
    placed = listed.where(F.col("title_id").isNotNull()).select("title_id", "platform", "n", "first", "last").unionByName(
        nameless.select(F.col("_found").alias("title_id"), "platform", "n", "first", "last")
    )
    remaps = known.where(F.col("remapped_to").isNotNull()).select("title_id", "remapped_to")
    both = F.explode(F.array_distinct(F.array_compact(F.array("title_id", "remapped_to")))).alias("title_id")
    per_id = placed.join(remaps, "title_id", "left").select(both, "platform", "n", "first", "last").groupBy("title_id", "platform").agg(
        F.sum("n").alias("n"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
    columns = ["program_id", "series_id", "content_class", "full_title", "title_id"]
    without = items.where(F.col("title_id").isNull()).select(*columns)
    seen = items.where(F.col("title_id").isNotNull()).select(*columns).join(per_id, "title_id", "left")
    return seen.unionByName(without, allowMissingColumns=True).select(
        *columns, "platform", F.coalesce("n", F.lit(0)).alias("listings"), "first_seen", "last_seen"
    )


def catalog_platform_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where and since when each catalog item is listed, after all backfills."""
    items = backfill(title_id_mapping(spark, base_dir), title_id_from_hits(spark, base_dir))
    return platform_presence(
        items, platform_titles(spark, base_dir), streaming_id_backfill(spark, base_dir), titles(spark, base_dir)
    )


def lenient_years(spark: SparkSession, base_dir: str) -> DataFrame:
    y = platform_titles(spark, base_dir).select("release_year").distinct()
    year = T.lenient_year(F.col("release_year"))
    return y.select("release_year", year.cast("string").alias("year_text"), year.alias("year"))


def worklist(pt: DataFrame) -> DataFrame:
    return pt.where(F.col("title_id").isNull()).select("title", "season", "release_year", "title_type").distinct()


def streaming_id_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    return worklist(platform_titles(spark, base_dir))


def streaming_titles_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    t = titles(spark, base_dir).select(
        "title_id", "original_title", "year", episode_fields(F.col("episode_info")).alias("e"),
        json_list_text(F.col("countries")).alias("countries"),
    )
    listings = platform_titles(spark, base_dir)
    # Listings without an id, about a third, stay out of the join: their null key is one task's.
    known, unknown = listings.where(F.col("title_id").isNotNull()), listings.where(F.col("title_id").isNull())
    joined = known.join(t, "title_id", "left").unionByName(unknown, allowMissingColumns=True)
    return joined.select(
        "title_id", "title", "season", "release_year", "title_type", "platform", "data_date",
        "original_title", "year", "e.episode_number", "e.season_number", "e.series_title_id", "countries",
    )


def streaming_id_backfill(spark: SparkSession, base_dir: str, order: Sequence[str] = DEFAULT_CASCADE) -> DataFrame:
    """Worklist titles resolved through the search cascade."""
    w = worklist(platform_titles(spark, base_dir)).withColumn(
        "_case", case_key(F.col("title"), T.lenient_year(F.col("release_year")).cast("string"))
    ).withColumn("title_id", F.lit(None).cast("string")).withColumn("provider", F.lit(None).cast("string"))
    out = resolve_cascade(w, "_case", title_id_from_hits(spark, base_dir), order, source_col="provider")
    return out.select("title", "season", "release_year", "title_type", "title_id", "provider")


def export_run(df: DataFrame, out_dir: str, run_ts: dt.datetime | None = None) -> str:
    """Write ``df`` as a run-stamped Parquet export below ``out_dir``; return its path."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    path = os.path.join(out_dir, f"run_ts={run_ts.strftime('%Y%m%dT%H%M%S')}")
    df.write.mode("overwrite").parquet(path)
    return path


def lookup_queries(cases: DataFrame, suffix: str = "", tail: str = QUERY_TAIL) -> DataFrame:
    """Ordered, distinct search queries per case ``(title, year, title_type)``."""
    syn = F.create_map(*[x for k, v in TYPE_SYNONYMS.items() for x in (F.lit(k), F.array(*[F.lit(s) for s in v]))])
    title = F.col("title")
    y = F.coalesce(F.col("year").cast("string"), F.lit(""))
    typ = F.col("title_type")
    own = F.when(typ != "", F.array(typ)).otherwise(F.array().cast("array<string>"))
    terms = F.concat(own, F.coalesce(F.try_element_at(syn, F.upper(typ)), F.array().cast("array<string>")))
    quoted = F.concat(F.lit('"'), title, F.lit('"'))
    first = F.array(F.concat(quoted, F.lit(" "), y, F.lit(suffix)))
    per_term = F.flatten(
        F.transform(
            terms,
            lambda t: F.array(
                F.concat(quoted, F.lit(" "), y, F.lit(" "), t, F.lit(suffix)),
                F.concat(quoted, F.lit(" "), t, F.lit(suffix)),
            ),
        )
    )
    joined = F.concat(F.array_join(F.filter(F.array(typ, title, y), lambda x: x != ""), ", "), F.lit(tail))
    queries = F.transform(
        F.concat(first, per_term, F.array(joined)), lambda q: T.strip_ws(F.replace(q, F.lit("  "), F.lit(" ")))
    )
    queries = F.array_distinct(F.filter(queries, lambda q: q != ""))
    return cases.select("title", "year", "title_type", F.posexplode(queries).alias("pos", "query")).select(
        "title", "year", "title_type", (F.col("pos") + 1).cast("int").alias("query_rank"), "query"
    )


def title_lookup_queries(spark: SparkSession, base_dir: str, suffix: str = "", tail: str = QUERY_TAIL) -> DataFrame:
    pt = platform_titles(spark, base_dir).where(F.col("title_id").isNull())
    cases = pt.select(
        T.strip_ws(F.col("title")).alias("title"),
        T.lenient_year(F.col("release_year")).alias("year"),
        T.strip_ws(F.coalesce(F.col("title_type"), F.lit(""))).alias("title_type"),
    ).distinct()
    return lookup_queries(cases, suffix, tail)


def platform_tv_seasons(
    spark: SparkSession,
    base_dir: str,
    platforms: Sequence[str] = ("Vistaplay", "Cinevo", "Nubeflix", "Ondaplus"),
    start: dt.date = dt.date(2021, 1, 1),
    end: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    pt = platform_titles(spark, base_dir).where(
        (F.col("title_type") == "Tv Show") & F.col("platform").isin(*platforms)
        & F.col("data_date").between(F.lit(start), F.lit(end))
    )
    genre = titles(spark, base_dir).select("title_id", F.replace(json_list_first(F.col("genres")), F.lit('"'), F.lit("")).alias("first_genre"))
    return (
        pt.join(genre, "title_id", "left")
        .select("title_id", "season", "aired_date", "regional_release_date", "first_genre")
        .distinct()
    )


def alt_title_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worklist titles resolved through the title dimension's own titles.

    Platform listings carry regional titles; the fallback compares accent-folded,
    lower-case titles (with a trailing Portuguese article moved to the front) and the
    year with the dimension's original titles. A listing is resolved only when exactly
    one title id matches; ``candidates`` tells how many did.
    """
    def fold(c: Column) -> Column:
        folded = T.collapse_ws(F.lower(T.ascii_fold(T.report_clean_title(c))))
        return F.regexp_replace(folded, "^(o|a|os|as), ", "$1 ")

    w = worklist(platform_titles(spark, base_dir)).withColumn("_year", T.lenient_year(F.col("release_year")))
    dim = titles(spark, base_dir).select(
        F.coalesce("remapped_to", "title_id").alias("title_id"), fold(F.col("original_title")).alias("_k"),
        F.col("year").alias("_year"),
    ).where(F.col("_k") != "").distinct()
    keyed = w.withColumn("_k", fold(F.col("title")))
    cands = keyed.join(dim, ["_k", "_year"], "left").groupBy("title", "season", "release_year", "title_type").agg(
        F.count_distinct("title_id").alias("candidates"), F.min("title_id").alias("_id")
    )
    return cands.select(
        "title", "season", "release_year", "title_type",
        F.when(F.col("candidates") == 1, F.col("_id")).alias("title_id"),
        F.col("candidates").cast("bigint"),
    )
