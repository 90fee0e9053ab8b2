import random

import numpy as np
import pytest

from spotlight.operators import fuzzy

WORDS = ["ab", "abc", "b", "cab", "acb", "bb", "ca", "abca", "x", "é"]


def _random_key(rng):
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 4)))


def test_chunked_search_equals_single_chunk(spark):
    rng = random.Random(3)
    keys = sorted({_random_key(rng) for _ in range(300)} - {""})
    probes = spark.createDataFrame([(k,) for k in keys[::3]], "k string")
    choices = spark.createDataFrame([(k,) for k in keys], "c string")
    one = fuzzy.best_matches(probes, "k", choices, "c", scorer="token_set").collect()
    many = fuzzy.best_matches(probes, "k", choices, "c", scorer="token_set", max_chunk_keys=40).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    p1 = fuzzy.pairs_above(choices, "c", 80.0).collect()
    p2 = fuzzy.pairs_above(choices, "c", 80.0, max_chunk_keys=40).collect()
    assert sorted(map(tuple, p1)) == sorted(map(tuple, p2))
