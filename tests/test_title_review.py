"""Claimed ids and platform listings of catalog items, against plain Python on whole tables."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from spotlight.plans import titles


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def test_candidates_have_the_votes_of_their_sources(spark, base):
    catalog, known = rows(base, "program_catalog"), {r["title_id"]: r for r in rows(base, "titles")}
    own, first = {r["program_id"]: r for r in catalog}, {}
    for r in sorted(catalog, key=lambda r: r["program_id"]):
        if r["content_class"] == "series" and r["season_number"] == r["episode_number"] == 1:
            first.setdefault(r["series_id"], r)
    claims = defaultdict(set)
    for r in rows(base, "xref_ids"):
        if r["title_id"] not in (None, "ERROR"):
            columns = {"a": ["ref_id"], "b": ["product_id", "group_number", "product_number"], "c": ["product_id"]}[r["source"]]
            for c in columns:
                claims[r["source"], r[c]].add(r["title_id"])
    want = set()
    for r in titles.title_id_backfill(spark, base).where("source = 'unresolved'").collect():
        row = own[r.program_id] if r.program_id else first[r.series_id]
        ref, key = (r.program_id, row["program_xref"]) if r.program_id else (r.series_id, row["series_xref"])
        votes = defaultdict(int)
        for source, name in (("a", ref), ("b", key), ("c", key)):
            for x in claims[source, name] if name is not None else ():
                votes[x] += 1
        item = (r.program_id, r.series_id, r.full_title, r.release_year)
        for k, x in enumerate(sorted(votes, key=lambda x: (-votes[x], x)), 1):
            title = known.get(x, {})
            want.add((*item, x, votes[x], k, title.get("original_title"), title.get("title_type"), title.get("year")))
        if not votes:
            want.add((*item, None, 0, None, None, None, None))
    got = titles.title_review_candidates(spark, base).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_presence_counts_every_listing_once(spark, base):
    remap = {r["title_id"]: r["remapped_to"] for r in rows(base, "titles")}
    year = lambda y: None if y is None or y != y else y
    found = {(r.title, r.season, year(r.release_year), r.title_type): r.title_id for r in titles.streaming_id_backfill(spark, base).collect()}
    seen = defaultdict(list)
    for r in rows(base, "platform_titles"):
        own = r["title_id"] or found.get((r["title"], r["season"], year(r["release_year"]), r["title_type"]))
        for x in {own, remap.get(own)} - {None}:
            seen[x, r["platform"]].append(r["data_date"])
    platforms = defaultdict(list)
    for x, platform in seen:
        platforms[x].append(platform)
    want = set()
    for r in titles.title_id_backfill(spark, base).collect():
        for p in platforms.get(r.title_id, [None]) if r.title_id else [None]:
            days = seen.get((r.title_id, p), [])
            want.add((r.program_id, r.series_id, r.full_title, r.title_id, p, len(days), min(days, default=None), max(days, default=None)))
    got = titles.catalog_platform_presence(spark, base).drop("content_class").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
