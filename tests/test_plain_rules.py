"""Jobs checked against their rules in plain Python, on tables with nulls and repeated rows."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from spotlight.plans import brands, titles
from spotlight.sources.tables import SCHEMAS


def rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def test_brand_frequency(spark, odd):
    count = Counter(r["source_brand"] for r in rows(odd, "ad_observations"))
    got = {r.source_brand: (r.n, r.share) for r in brands.brand_frequency(spark, odd).collect()}
    assert got == {k: (n, pytest.approx(n / count.total())) for k, n in count.items()}


def test_feed_column_profile(spark, odd):
    table = rows(odd, "ad_observations")
    for r in brands.feed_column_profile(spark, odd).collect():
        held = [x[r.column] for x in table if x[r.column] is not None]
        blank = sum(isinstance(v, str) and not v.strip(" ") for v in held)
        assert (r.rows, r.non_null, r.blank, r["distinct"]) == (len(table), len(held), blank, len(set(held))), r.column


MASTER = "row_ord long, alias string, clean_brand string, advertiser string"


def test_learned_aliases_can_displace_rows_of_the_master(spark):
    # made-up brands for the test
    master = spark.createDataFrame([(1, "Acme", "Acme", "Zeta"), (2, None, "x", "x"), (3, "Luz", "Luz", None)], MASTER)
    mapping = spark.createDataFrame(
        [("ACMÉ", "Acme Foods", "Alfa", "accepted", "fuzzy"), ("luz", "Luz Sol", "Beta", "accepted", "exact"),
         ("Mar", "Mar", "Mar", "review", "fuzzy")],
        "raw_name string, clean_brand string, advertiser string, decision string, match_type string",
    )
    acme, luz = ("ACME", "ACMÉ", "Acme Foods", "Alfa"), ("LUZ", "luz", "Luz Sol", "Beta")
    old_acme, old_luz = ("ACME", "Acme", "Acme", "Zeta"), ("LUZ", "Luz", "Luz", None)
    for mode, want in {"fuzzy": {acme, old_luz}, "exact": {old_acme, luz}, "all": {acme, luz}}.items():
        assert {tuple(r) for r in brands.learn_into_master(mapping, master, mode).collect()} == want


def test_new_aliases_never_displace_rows_of_the_master(spark):
    # made-up brands for the test
    master = spark.createDataFrame([(2, "ACME", "Late", "B"), (1, "Acme", "Early", "A")], MASTER)
    mapping = spark.createDataFrame(
        [("ACME", "acme", "New", "N", "accepted", "brand"), ("B SOL", " Sol ", "Second", "S", "accepted", "brand"),
         ("A SOL", "Sol", "First", "F", "accepted", "brand"), ("MAR", "Mar", None, "M", "accepted", "advertiser"),
         ("RIO", "Rio", "Rio", "R", "review", "brand")],
        "brand_key string, source_brand string, clean_brand string, advertiser string, decision string, match_scope string",
    )
    got = {tuple(r) for r in brands.add_new_aliases(mapping, master).collect()}
    assert got == {("ACME", "Acme", "Early", "A", False), ("SOL", "Sol", "First", "F", True)}


def test_consensus_and_consolidated_ids(spark, odd):
    named = defaultdict(set)
    for r in rows(odd, "xref_ids"):
        places = {"a": ["ref_id"], "b": ["product_id", "group_number", "product_number"], "c": ["product_id"]}[r["source"]]
        for key in {r[p] for p in places} - {None}:
            named[r["source"], key] |= {r["title_id"]} - {None}
    agreed = set()
    for r in titles.title_mapping_residual(spark, odd).collect():
        levels = [("program", r.program_id, r.program_xref)]
        if r.content_class == "series":
            levels = [("series", r.series_id, r.series_xref), ("season", r.series_id, r.season_xref)]
        for level, ref, key in levels:
            ids = named["a", ref] & named["b", key] & named["c", key]
            agreed |= {(r.program_id, r.series_id, level, x) for x in ids}
    assert {tuple(r) for r in titles.title_id_consensus(spark, odd).collect()} == agreed

    programs = {(r.program_id, r.series_id, r.title_id) for r in titles.title_match_programs(spark, odd).collect()}
    programs |= {(p, s, x) for p, s, level, x in agreed if level == "program"}
    series = {(r.series_id, r.series_title_id) for r in titles.title_match_series(spark, odd).collect()}
    series |= {(s, x) for _, s, level, x in agreed if level == "series"}
    want = set()
    for r in titles.catalog(spark, odd).collect():
        own = [x for p, s, x in programs if p == r.program_id and p == min(q for q, t, y in programs if (t, y) == (s, x))]
        of_series = [x for s, x in series if s is not None and s == r.series_id]
        if own or of_series:
            want.add((r.program_id, r.series_id, min(own, default=None), min(of_series, default=None)))
    assert {tuple(r) for r in titles.title_id_consolidate(spark, odd).collect()} == want


def test_overrides_change_their_series_alone(spark, odd):
    before = {(r.program_id, r.series_id): r for r in titles.title_id_mapping(spark, odd).collect()}
    renamed, hidden = sorted(s for (p, s), r in before.items() if p is None and r.title_id)[:2]
    after = titles.title_id_mapping(spark, odd, [(renamed, "Another name", False), (hidden, None, True)]).collect()
    changed = {r.series_id: (r.full_title, r.title_id) for r in after if r != before[r.program_id, r.series_id]}
    assert changed == {
        renamed: ("Another name", before[None, renamed].title_id), hidden: (before[None, hidden].full_title, None)
    }


def test_alternative_titles_need_a_single_match(spark, tmp_path):
    # made-up listings and titles for the test
    listed = [{"title": "Farol, O", "release_year": 2001.0}, {"title": "Lua", "release_year": 2002.0}]
    known = [("t1", "O Farol", 2001), ("t2", "Lua", 2002), ("t3", "LUA", 2002), ("t4", "Farol", 2001)]
    known = [dict(zip(("title_id", "original_title", "year"), r)) for r in known]
    for table, data in {"platform_titles": listed, "titles": known}.items():
        spark.createDataFrame(data, SCHEMAS[table]).write.parquet(str(tmp_path / f"{table}.parquet"))
    got = {r.title: (r.title_id, r.candidates) for r in titles.alt_title_fallback(spark, str(tmp_path)).collect()}
    assert got == {"Farol, O": ("t1", 1), "Lua": (None, 2)}


def test_resumed_lookups_include_new_cases(spark, tmp_path):
    # made-up cases for the test
    hits = spark.createDataFrame([("a", "search_a", "t1"), ("b", "search_b", "t2")], "case_key string, service string, title_id string")
    cases = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    for part, want in ((cases.where("k = 'a'"), {("a", "t1")}), (cases, {("a", "t1"), ("b", "t2"), (None, None)})):
        got = titles.backfill_resumable(part, "k", hits, str(tmp_path / "state"))
        assert {(r.k, r.title_id) for r in got.collect()} == want
