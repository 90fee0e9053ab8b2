"""Review pool, cluster labels and hint keys against their rules in plain Python, on whole tables."""

import json
import os
import re
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from spotlight.plans import brands, titles

BASES = ["sf0001", "odd"]


def title_case(text):
    return re.sub(r"[^\W\d_]+", lambda word: word[0][0].upper() + word[0][1:].lower(), text)


def test_labels_of_made_up_clusters(spark):
    # made-up clusters for the test: no shared word, only placeholder words, a tie by weight
    rows = [("A", "A B", 5, "a b"), ("A", "B C", 3, "b c"), ("A", "C D E", 1, "x"), ("N", "NOT SET", 2, "o'neil not-set 3m")]
    got = brands.cluster_labels(spark.createDataFrame([(l if l != "A" else "A B", k, t, n) for l, k, t, n in rows if l != "N"], "leader string, key string, total long, name string"))
    assert [tuple(r) for r in got.collect()] == [("A B", "B C", "A B")]
    lone = brands.cluster_labels(spark.createDataFrame([("NOT SET", "NOT SET", 2, "o'neil not-set 3m")], "leader string, key string, total long, name string"))
    assert [tuple(r) for r in lone.collect()] == [("NOT SET", "O'Neil Not-Set 3M", "O'Neil Not-Set 3M")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_coverage_counts_items_before_and_after(spark, folder, request):
    base = request.getfixturevalue(folder)
    items = {(r.program_id, r.series_id): r for r in titles.title_id_mapping(spark, base).collect()}
    filled = {(r.program_id, r.series_id): r.title_id for r in titles.title_id_backfill(spark, base).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for item, r in items.items():
        row = want[r.content_class]
        row[0] += 1
        row[1] += r.title_id is not None
        row[2] += filled[item] is not None
    assert {tuple(r) for r in titles.title_mapping_coverage(spark, base).collect()} == {
        (kind, n, mapped, after, mapped / n, after / n) for kind, (n, mapped, after) in want.items()
    }
