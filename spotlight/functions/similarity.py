"""String similarity: Indel ratio and token-set ratio.

``ratio(a, b) = 200 * LCS(a, b) / (len(a) + len(b))`` (100 when both are empty), with
the longest common subsequence computed by the bit-parallel recurrence of Hyyrö (2004):
one machine-word step per character of the shorter string, Python integers for any
length. ``token_set_ratio`` splits on spaces into distinct tokens, takes the shared set
``I`` and the rests ``A``, ``B`` (sorted, space-joined) and scores
``max(ratio(I+A, I+B), ratio(I, I+A), ratio(I, I+B))``; 0 when a side has no token,
100 when ``I`` is non-empty and one rest is empty.

Scores are exact rationals rounded once, so equal scores compare equal and thresholds
such as 90 are decided without drift. Spark exposes them as Arrow-batched pandas UDFs
for scoring given pairs; the search for best matches lives in
``spotlight.operators.fuzzy``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings (bit-parallel)."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    bit = 1
    for ch in a:
        masks[ch] = masks.get(ch, 0) | bit
        bit <<= 1
    full = bit - 1
    v = full
    for ch in b:
        m = masks.get(ch)
        if m is None:
            continue
        u = v & m
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


def tokens(s: str) -> set[str]:
    return {t for t in s.split(" ") if t} if s else set()


def token_set_parts(ta: set[str], tb: set[str]) -> tuple[str, str, str]:
    inter = " ".join(sorted(ta & tb))
    return inter, " ".join(sorted(ta - tb)), " ".join(sorted(tb - ta))


def token_set_ratio_tokens(ta: set[str], tb: set[str]) -> float:
    if not ta or not tb:
        return 0.0
    shared = ta & tb
    if shared and (ta <= tb or tb <= ta):
        return 100.0
    sect, diff_ab, diff_ba = token_set_parts(ta, tb)
    i, p, q = len(sect), len(diff_ab), len(diff_ba)
    if i == 0:
        return ratio(diff_ab, diff_ba)
    # I+" "+A against I+" "+B: the shared prefix is part of every longest subsequence.
    r1 = 200.0 * (i + 1 + lcs_length(diff_ab, diff_ba)) / (2 * i + 2 + p + q)
    r2 = 200.0 * i / (2 * i + 1 + p)
    r3 = 200.0 * i / (2 * i + 1 + q)
    return max(r1, r2, r3)


def token_set_ratio(a: str, b: str) -> float:
    return token_set_ratio_tokens(tokens(a), tokens(b))


def jaccard_tokens(ta: set[str], tb: set[str]) -> float:
    union = ta | tb
    return len(ta & tb) / len(union) if union else 0.0


def token_guard(ta: set[str], tb: set[str], min_shared: int = 2, min_jaccard: float = 0.5) -> bool:
    """Token overlap guard of fuzzy acceptance: enough shared tokens, or enough Jaccard."""
    return len(ta & tb) >= min_shared or jaccard_tokens(ta, tb) >= min_jaccard


@pandas_udf(DoubleType())
def _indel_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(
        [None if (x is None or y is None) else ratio(x, y) for x, y in zip(a, b)], dtype="float64"
    )


@pandas_udf(DoubleType())
def _token_set_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(
        [None if (x is None or y is None) else token_set_ratio(x, y) for x, y in zip(a, b)], dtype="float64"
    )


def indel_ratio(a: Column, b: Column) -> Column:
    """Indel similarity ratio (0-100) of two string columns; null if either is null."""
    return _indel_ratio_udf(a, b)


def token_set_ratio_col(a: Column, b: Column) -> Column:
    """Token-set ratio (0-100) of two string columns; null if either is null."""
    return _token_set_ratio_udf(a, b)


def token_array(col: Column) -> Column:
    """Distinct space-separated tokens of a key, as an array (empty tokens dropped)."""
    return F.array_distinct(F.filter(F.split(col, " "), lambda t: t != ""))


def shared_token_count(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(token_array(a), token_array(b)))


def token_jaccard(a: Column, b: Column) -> Column:
    ta, tb = token_array(a), token_array(b)
    union = F.size(F.array_union(ta, tb))
    return F.when(union > 0, F.size(F.array_intersect(ta, tb)) / union).otherwise(F.lit(0.0))
