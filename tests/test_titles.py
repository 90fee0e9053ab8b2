import os

import pytest

from spotlight.plans import titles as t
from spotlight.plans import titles_sql as q
from tests.conftest import assert_same_rows, duck

CASES = [
    (t.title_json_fields, q.TITLE_JSON_FIELDS_SQL),
    (t.title_dimension, q.TITLE_DIMENSION_SQL),
    (t.title_match_programs, q.TITLE_MATCH_PROGRAMS_SQL),
    (t.title_match_series, q.TITLE_MATCH_SERIES_SQL),
    (t.title_mapping_residual, q.TITLE_MAPPING_RESIDUAL_SQL),
    (t.url_title_ids, q.URL_TITLE_IDS_SQL),
    (t.title_id_from_hits, q.TITLE_ID_FROM_HITS_SQL),
    (t.lenient_years, q.LENIENT_YEARS_SQL),
    (t.streaming_id_worklist, q.STREAMING_ID_WORKLIST_SQL),
    (t.streaming_titles_enriched, q.STREAMING_TITLES_ENRICHED_SQL),
    (t.platform_tv_seasons, q.PLATFORM_TV_SEASONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_titles_match_sql(spark, which, job, sql):
    base = os.path.join(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), which)
    assert_same_rows(job(spark, base), duck(base, sql))


def test_lookup_queries_order_and_dedup(spark):
    # made-up listing cases for the test
    cases = spark.createDataFrame(
        [("Farol", 2009, "PELICULA"), ("Lua", None, ""), ("Mar  Azul", 2001, "Tv Show")],
        "title string, year int, title_type string",
    )
    rows = t.lookup_queries(cases, suffix="", tail=", X").orderBy("title", "query_rank").collect()
    farol = [r.query for r in rows if r.title == "Farol"]
    assert farol == [
        '"Farol" 2009', '"Farol" 2009 PELICULA', '"Farol" PELICULA', '"Farol" 2009 feature film',
        '"Farol" feature film', '"Farol" 2009 movie', '"Farol" movie', "PELICULA, Farol, 2009, X",
    ]
    assert [r.query for r in rows if r.title == "Lua"] == ['"Lua"', "Lua, X"]
    assert [r.query_rank for r in rows if r.title == "Lua"] == [1, 2]


def test_backfill_keeps_rows_and_is_idempotent(spark, sf001):
    m = t.title_id_mapping(spark, sf001)
    hits = t.title_id_from_hits(spark, sf001)
    once = t.backfill(m, hits)
    twice = t.backfill(m, hits, order=("search_a", "search_b", "search_a", "search_b"))
    assert once.count() == m.count()
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.where("title_id = 'ERROR'").count() == 0
    assert once.where("source = 'search_a'").count() > 0


def test_refresh_rerun_adds_nothing(spark, sf001):
    out = t.title_mapping_refresh(spark, sf001)
    again = t.refresh(out.drop("is_added"), t.backfill(t.title_id_mapping(spark, sf001), t.title_id_from_hits(spark, sf001)))
    assert again.where("is_added").count() == 0
    assert out.where("is_added").count() > 0


def test_resumable_backfill_resumes(spark, sf001, tmp_path):
    w = t.worklist(t.platform_titles(spark, sf001)).withColumn(
        "_case", t.case_key(t.F.col("title"), t.T.lenient_year(t.F.col("release_year")).cast("string"))
    )
    hits = t.title_id_from_hits(spark, sf001)
    state = str(tmp_path / "state")
    first = t.backfill_resumable(w, "_case", hits, state)
    again = t.backfill_resumable(w, "_case", hits, state)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    ref = t.streaming_id_backfill(spark, sf001)
    assert first.where("title_id is not null").count() == ref.where("title_id is not null").count()
