"""Staged title lookups, the mapping audit, fuzzy thresholds and learned answers, against plain Python on whole tables."""

import datetime as dt
import os
import re
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from spotlight.plans import titles

STOPPED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sf0001", "odd"])
def small(request):
    return request.getfixturevalue(request.param)


def rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def best_hits(calls):
    """The best-ranked id of each case and service; a missing rank comes last."""
    found = {}
    for c in calls:
        hit = re.search(r"/title/(tt[0-9]{7,})(?:[/?#]|$)", c["body"] or "")
        if c["status"] == 200 and hit and c["case_key"] is not None:
            rank = [(c[r] is None, c[r] or 0) for r in ("query_rank", "hit_rank")]
            found.setdefault((c["case_key"], c["service"]), []).append((rank, hit[1]))
    return {k: min(v)[1] for k, v in found.items()}


def test_restarted_lookups_keep_saved_ids(spark, base, tmp_path):
    movies = defaultdict(bool)
    for r in titles.title_id_mapping(spark, base).where("title_id is null").collect():
        if r.full_title is not None and r.release_year is not None:
            movies[f"{r.full_title.strip()}|{r.release_year}"] |= r.content_class == "movie"
    calls = [c for c in rows(base, "resolver_calls") if c["service"] in ("search_a", "search_b")]
    late = lambda c: c["sent_at"].replace(tzinfo=dt.timezone.utc) >= STOPPED
    early, every = best_hits([c for c in calls if not late(c)]), best_hits(calls)
    want = set()
    for case, is_movie in movies.items():
        saved, stage, lookups = None, None, 0
        for k, (service, hits) in enumerate([("search_a", early), ("search_b", early), ("search_a", every), ("search_b", every)], 1):
            if saved is None and (is_movie or k > 2):
                lookups += 1
                saved = hits.get((case, service))
                stage = k if saved else None
        want.add((case, saved, stage, lookups))
    state = str(tmp_path / "state")
    got = titles.title_backfill_resume(spark, base, STOPPED, state).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    # A last stage that is repeated after a stop finds its own lookups and adds none.
    cases = spark.createDataFrame([(c,) for c in movies], "case_key string")
    titles.search_stage(cases, titles.title_id_from_hits(spark, base), "search_b", 4, state)
    assert set(map(tuple, titles.stage_results(spark, state).collect())) == want


def test_audit_of_made_items(spark):
    # made-up catalog items for the test
    items = spark.createDataFrame(
        [("p1", "movie", "Río", 2001, "tt1"), ("p2", "movie", "Rio", 2003, "tt1"), ("p3", "series", "Lua", None, "tt2"), ("p4", "movie", None, 1990, "tt9")],
        "program_id string, content_class string, full_title string, release_year int, title_id string",
    ).withColumn("series_id", titles.F.lit(None).cast("string"))
    known = spark.createDataFrame(
        [("tt1", "RIO", "movie", 2001, None), ("tt2", "Farol", "movie", 1950, "tt1")],
        "title_id string, original_title string, title_type string, year int, remapped_to string",
    )
    assert {r.program_id: r.problems for r in titles.audit(items, known).collect()} == {
        "p1": "shared", "p2": "year, shared", "p3": "merged, type, title", "p4": "unknown",
    }
