"""Exact fuzzy search without cross joins: best match per key, and all pairs above a threshold.

The token-set ratio of two keys is the best of two parts, and each has a search of its own:

* How much of one key are the words that both share? Every key is listed under each set of its
  words. A set knows its first and its shortest key, so one join answers this for all keys.
* How alike are the whole texts? The letters that two texts share bound their ratio. Probe keys
  that the first part left below 100 and choices (a dictionary of distinct keys) are dealt into
  blocks of a bounded size that meet in tasks of their own. There a text's letters are the bits of
  a few numbers, so one pass counts what two texts do not share, and only choices that can still
  beat (or tie) the best found are scored, many pairs at once.

The Indel ratio needs the second part alone. Keys of more than MOST_WORDS words have too many sets
of words; they meet all others in blocks, with bounds for both parts.

Nothing is sampled or capped, nothing passes through the driver but counts, and the result equals
scoring every pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotlight.functions.similarity import lcs_length, ratio, token_array, token_set_ratio, token_set_ratio_tokens, tokens
from spotlight.session import cut_lineage

#: Choices of a block and their characters, and the most and fewest probe keys that meet a block in one task.
DEFAULT_MAX_CHUNK_KEYS = 100_000
DEFAULT_MAX_CHUNK_CHARS = 4_000_000
PROBE_BLOCK, LEAST_PROBES = 20_000, 250

#: Most words of a key that is listed under every set of its words.
MOST_WORDS = 8

#: Letters with a bit of their own in a block, probe keys of one group, and choices that a group meets at a time.
LETTERS, PRODUCT, STRIP = 256, 64, 16_384

#: Letters of a text that are scored as the bits of one number, and pairs that are scored at a time.
WIDTH, PAIRS = 64, 20_000

SCORERS = {"ratio": ratio, "token_set": token_set_ratio}


class _ChoiceIndex:
    """Per-chunk arrays used to bound and score candidates inside a Python worker."""

    def __init__(self, keys: list[str], ties: list, scorer: str):
        order = sorted(range(len(keys)), key=lambda j: (ties[j], keys[j]))
        self.keys = [keys[j] for j in order]
        self.ties = [ties[j] for j in order]
        self.tie_rank = np.arange(len(self.keys))
        self.scorer = scorer
        if scorer == "token_set":
            self.sets = [tokens(k) for k in self.keys]
            self.text = [" ".join(sorted(s)) for s in self.sets]
            self.ntok = np.array([len(s) for s in self.sets], dtype=np.int64)
            postings: dict[str, list[int]] = {}
            for j, s in enumerate(self.sets):
                for t in s:
                    postings.setdefault(t, []).append(j)
            self.postings = {t: np.array(v, dtype=np.int64) for t, v in postings.items()}
        else:
            self.text = list(self.keys)
        self.lens = np.array([len(s) for s in self.text], dtype=np.int64)
        alphabet = sorted({c for s in self.text for c in s})
        self.col = {c: i for i, c in enumerate(alphabet)}
        hist = np.zeros((len(self.text), max(1, len(alphabet))), dtype=np.int32)
        for j, s in enumerate(self.text):
            for c in s:
                hist[j, self.col[c]] += 1
        self.hist = hist

    def _overlap(self, text: str, floor: float | None = None) -> np.ndarray:
        """Character-multiset overlap of ``text`` with every choice, an upper bound of LCS.

        With a ``floor``, choices whose lengths alone cap the ratio below it
        (``200 * min(la, lb) / (la + lb)``) get that length cap instead, so the
        histogram work is spent only on the length window that can still reach it.
        """
        lx = len(text)
        if floor is not None and floor > 0:
            total = lx + self.lens
            cap = np.minimum(lx, self.lens)
            in_window = (200.0 * cap >= floor * total) | (total == 0)
            out = cap.astype(np.int64)
            rows = np.nonzero(in_window)[0]
            if rows.size:
                out[rows] = self._hist_overlap(text, self.hist[rows])
            return out
        return self._hist_overlap(text, self.hist)

    def _hist_overlap(self, text: str, hist: np.ndarray) -> np.ndarray:
        h = np.zeros(hist.shape[1], dtype=np.int32)
        for c in text:
            k = self.col.get(c)
            if k is not None:
                h[k] += 1
        return np.minimum(hist, h).sum(axis=1)

    def bounds(self, probe: str, floor: float | None = None):
        """Upper bound of the score against every choice, and the probe's scoring form.

        Bounds below ``floor`` are only guaranteed to be below it, not tight.
        """
        if self.scorer == "token_set":
            tp = tokens(probe)
            if not tp:
                return np.zeros(len(self.keys)), tp
            text = " ".join(sorted(tp))
            lx = len(text)
            total = lx + self.lens
            ovl = self._overlap(text, floor)
            bound = np.where(total > 0, 200.0 * ovl / np.maximum(total, 1), 0.0)
            shared_len = np.zeros(len(self.keys), dtype=np.int64)
            shared_cnt = np.zeros(len(self.keys), dtype=np.int64)
            for t in tp:
                idx = self.postings.get(t)
                if idx is not None:
                    shared_len[idx] += len(t)
                    shared_cnt[idx] += 1
            has = shared_cnt > 0
            if has.any():
                i = shared_len + shared_cnt - 1
                subset = has & ((shared_cnt == len(tp)) | (shared_cnt == self.ntok))
                p = lx - i - 1
                q = self.lens - i - 1
                with np.errstate(divide="ignore", invalid="ignore"):
                    r2 = 200.0 * i / (2 * i + 1 + p)
                    r3 = 200.0 * i / (2 * i + 1 + q)
                    r1 = 200.0 * (i + 1 + np.minimum(p, q)) / (2 * i + 2 + p + q)
                shared_bound = np.where(subset, 100.0, np.maximum(np.maximum(r1, r2), r3))
                bound = np.where(has, shared_bound, bound)
            bound = np.where(self.ntok == 0, 0.0, bound)
            return bound, tp
        lx = len(probe)
        total = lx + self.lens
        ovl = self._overlap(probe, floor)
        bound = np.where(total > 0, 200.0 * ovl / np.maximum(total, 1), 100.0)
        return bound, probe

    def score(self, form, j: int) -> float:
        if self.scorer == "token_set":
            return token_set_ratio_tokens(form, self.sets[j])
        return ratio(form, self.text[j])


def _best_for(idx: _ChoiceIndex, probe: str, threshold: float | None):
    """(best index, score) for one probe; index None when nothing scores above 0 or the threshold."""
    bound, form = idx.bounds(probe, threshold)
    floor = threshold if threshold is not None else 0.0
    cand = np.nonzero(bound >= floor)[0] if threshold is not None else np.nonzero(bound > 0)[0]
    if cand.size == 0:
        return None, 0.0
    order = cand[np.lexsort((idx.tie_rank[cand], -bound[cand]))]
    best_j, best_s = None, -1.0
    for j in order:
        b = bound[j]
        if best_j is not None and (b < best_s or (b == best_s and j > best_j)):
            break
        s = idx.score(form, int(j))
        if s > best_s or (s == best_s and j < best_j):
            best_j, best_s = int(j), s
    if best_j is None or best_s <= 0 or (threshold is not None and best_s < threshold):
        return None, max(best_s, 0.0) if threshold is None else 0.0
    return best_j, best_s


def _pairs_for(idx: _ChoiceIndex, probe: str, threshold: float):
    bound, form = idx.bounds(probe, threshold)
    out = []
    for j in np.nonzero(bound >= threshold)[0]:
        other = idx.keys[int(j)]
        if other <= probe:
            continue
        s = idx.score(form, int(j))
        if s >= threshold:
            out.append((other, s))
    return out


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every letter of ``texts`` with the number of its text.

    The second a of a text is another letter than its first, so a text has no letter twice.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), np.array([len(t) for t in texts], np.int64))
    ordered = np.sort(rows << 21 | points)
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    nth = np.arange(len(ordered)) - np.repeat(first, np.diff(first, append=len(ordered)))
    return ordered >> 21, nth << 21 | (ordered & 0x1FFFFF)


class _Lines:
    """Texts letter by letter, for scoring many pairs at once.

    In a token-set search every word, the last one too, ends with a space of its own. Words that two
    texts share are then left out whole, and what stays keeps its order.
    """

    def __init__(self, texts: list[str], scorer: str, letters: np.ndarray | None = None, ids: dict[str, int] | None = None):
        self.ids = {} if ids is None else ids
        self.end = int(scorer == "token_set")
        self.lens = np.array([len(t) for t in texts], np.int64)
        sizes = self.lens + self.end
        points = np.frombuffer((" " * self.end).join([*texts, ""]).encode("utf-32-le"), np.uint32)
        self.letters = np.unique(points) if letters is None else letters
        rows = np.repeat(np.arange(len(texts)), sizes)
        starts = np.cumsum(sizes) - sizes
        at = np.arange(len(points)) - starts[rows]
        held = at < WIDTH
        rows, at, points = rows[held], at[held], points[held]
        place = np.minimum(np.searchsorted(self.letters, points), max(len(self.letters) - 1, 0))
        #: Letters by number from 1; 0 is no letter, or one that the other side never has.
        self.codes = np.zeros((len(texts), WIDTH), np.int32)
        if len(self.letters):
            self.codes[rows, at] = np.where(self.letters[place] == points, place + 1, 0)
        if self.end:
            spaces = np.zeros((len(texts), WIDTH), np.uint8)
            spaces[rows, at] = points == 32
            self.word_at = np.minimum(np.cumsum(spaces, axis=1, dtype=np.uint8) - spaces, MOST_WORDS)
            self.words = np.full((len(texts), MOST_WORDS + 1), -1 if ids is None else -2, np.int64)
            self.word_sizes = np.zeros((len(texts), MOST_WORDS + 1), np.int64)
            parts = [text.split(" ")[:MOST_WORDS] if text else [] for text in texts]
            counts = np.array([len(part) for part in parts], np.int64)
            rows, flat = np.repeat(np.arange(len(texts)), counts), list(chain.from_iterable(parts))
            at = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
            if ids is None:
                self.ids = {word: k for k, word in enumerate(dict.fromkeys(flat))}
            self.words[rows, at] = [self.ids.get(word, -2) for word in flat]
            self.word_sizes[rows, at] = [len(word) + 1 for word in flat]

    def scores(self, choices: _Lines, rows: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Indel ratio of text ``rows[k]`` with choice ``found[k]``, after the words that both share.

        All pairs take each step of ``lcs_length`` together; a text's places are the bits of a number.
        """
        bits = np.uint64(1) << np.arange(WIDTH, dtype=np.uint64)
        masks = np.zeros((len(self.lens), len(self.letters) + 1), np.uint64)
        np.bitwise_or.at(masks, (np.arange(len(self.lens))[:, None], self.codes), bits)
        masks[:, 0] = 0
        out = np.zeros(len(rows))
        for start in range(0, len(rows), PAIRS):
            row, choice = rows[start : start + PAIRS], found[start : start + PAIRS]
            total = self.lens[row] + choices.lens[choice]
            codes = choices.codes[choice, : min(choices.lens[choice].max() + self.end, WIDTH)]
            open_places, shared = np.full(len(row), ~np.uint64(0)), 0
            if self.end:
                same = choices.words[choice][:, :, None] == self.words[row][:, None, :]
                ours, theirs = same.any(axis=1), same.any(axis=2)
                shared = (choices.word_sizes[choice] * theirs).sum(axis=1)
                some = np.flatnonzero(shared)
                codes[some] *= ~np.take_along_axis(theirs[some], choices.word_at[choice[some], : codes.shape[1]].astype(np.int64), axis=1)
                left = ~np.take_along_axis(ours[some], self.word_at[row[some]].astype(np.int64), axis=1)
                open_places[some] = (left * bits).sum(axis=1, dtype=np.uint64)
            places = np.full(len(row), ~np.uint64(0))
            for column in codes.T:
                hit = places & masks[row, column] & open_places
                places = (places + hit) | (places - hit)
            common = shared + WIDTH - np.bitwise_count(places).astype(np.int64) - self.end
            out[start : start + PAIRS] = 200.0 * common / np.maximum(total, 1)
        return out


class _LetterIndex:
    """A block of choices by length, with their letters as bits of a few numbers."""

    def __init__(self, keys: list[str], ties: list, scorer: str):
        self.scorer = scorer
        first = sorted(range(len(keys)), key=lambda j: (ties[j], keys[j]))
        texts = self.texts(keys)
        order = sorted(range(len(keys)), key=lambda r: len(texts[first[r]]))
        self.rank = np.array(order, np.int64)
        self.keys, self.ties = ([values[first[r]] for r in order] for values in (keys, ties))
        texts = [texts[first[r]] for r in order]
        self.lens = np.array([len(t) for t in texts], np.int64)
        self.letters, counts = np.unique(_letters(texts)[1], return_counts=True)
        # The first number holds the letters that tell most choices apart.
        self.bits = np.argsort(np.argsort(-counts * (len(texts) - counts), kind="stable"))
        self.spelled = np.ascontiguousarray(self.spell(texts)[0].T)
        self.lines = _Lines(texts, scorer)

    def texts(self, keys: list[str]) -> list[str]:
        return [" ".join(sorted(tokens(k))) for k in keys] if self.scorer == "token_set" else keys

    def spell(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The letters of each text as bits, and how many of its letters no choice has."""
        spelled = np.zeros((len(texts), max(1, math.ceil(min(len(self.letters), LETTERS) / 64))), np.uint64)
        rows, letters = _letters(texts)
        if not len(self.letters):
            return spelled, np.bincount(rows, minlength=len(texts))
        at = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        known, bits = self.letters[at] == letters, self.bits[at]
        held = known & (bits < LETTERS)
        np.bitwise_or.at(spelled, (rows[held], bits[held] >> 6), np.uint64(1) << (bits[held] & 63).astype(np.uint64))
        return spelled, np.bincount(rows[~known], minlength=len(texts))

    def groups(self, probes: list[str]) -> Iterator[tuple[np.ndarray, _Group]]:
        """The probes in groups of like length, with their numbers."""
        texts = self.texts(probes)
        by_length = np.argsort([len(t) for t in texts], kind="stable")
        for start in range(0, len(probes), PRODUCT):
            part = by_length[start : start + PRODUCT]
            yield part, _Group(self, [probes[i] for i in part], [texts[i] for i in part])

    def best(self, probes: list[str], floors: np.ndarray) -> Iterator[tuple[str, int, float]]:
        """The best choice of each probe that has one above 0 and not below its floor.

        Floors come down in steps: few choices share enough letters for a high score. A step
        scores only choices whose bounds the steps before did not reach.
        """
        for part, group in self.groups(probes):
            own, step, best = floors[part], 90, np.full(len(part), -1)
            tops, above, left = np.zeros(len(part)), np.full(len(part), np.inf), np.arange(len(part))
            while len(left):
                steps = np.maximum(own, step)
                rows, found, scores = group.near(left, np.maximum(steps, tops), steps, above)
                order = np.lexsort((self.rank[found], -scores, rows))
                first = order[np.flatnonzero(np.diff(rows[order], prepend=-1))]
                i, j, top = rows[first], found[first], scores[first]
                better = (top > tops[i]) | ((top == tops[i]) & (best[i] >= 0) & (self.rank[j] < self.rank[best[i]]))
                best[i[better]], tops[i[better]] = j[better], top[better]
                done = (best >= 0) & (tops >= steps)
                for i in left[done[left]].tolist():
                    yield probes[part[i]], int(best[i]), float(tops[i])
                left = left[~done[left] & (steps > own)[left]]
                above, step = steps, step - 5


class _Group:
    """A few probes of like length, and how many letters each does not share with each choice."""

    def __init__(self, index: _LetterIndex, probes: list[str], texts: list[str]):
        self.index, self.probes, self.texts = index, probes, texts
        self.size = np.array([len(t) for t in texts], np.int64)
        self.spelled, self.lost = index.spell(texts)
        #: By the first number of letters alone, for the choices from ``low`` to ``high``.
        self.gaps = np.empty((len(texts), len(index.lens)), np.uint8)
        self.low = self.high = int(np.searchsorted(index.lens, self.size[0]))
        self.lines: _Lines | None = None

    def _reach(self, low: int, high: int) -> None:
        for start, stop in ((low, self.low), (self.high, high)):
            for at in range(start, stop, STRIP):
                part = slice(at, min(at + STRIP, stop))
                for gaps, letters in zip(self.gaps, self.spelled[:, 0]):
                    np.bitwise_count(self.index.spelled[0, part] ^ letters, out=gaps[part])
        self.low, self.high = min(low, self.low), max(high, self.high)

    def near(
        self, rows: np.ndarray, least: np.ndarray, steps: np.ndarray, above: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probes of ``rows``, choices and scores of the pairs whose bounds reach ``least`` but not ``above``.

        ``steps`` are not above ``least``; they limit the lengths of the choices to look at. The words
        that two keys share count towards a score, but not their share in one key alone.
        """
        index, size, share = self.index, self.size[rows], steps[rows].min() / 200
        reach = share / (1 - share)
        low = int(np.searchsorted(index.lens, math.floor(size[0] * reach)))
        high = int(np.searchsorted(index.lens, math.ceil(size[-1] / reach), "right")) if reach > 0 else len(index.lens)
        self._reach(low, high)
        # What the longest probe and a choice may differ by.
        spare = np.arange(index.lens[-1] + 1) + size[-1]
        spare = np.minimum(spare * (1 - 2 * share) + 0.01, 255).astype(np.uint8)[index.lens[low:high]]
        hits = [np.flatnonzero(self.gaps[row, low:high] <= spare) for row in rows]
        rows, found = np.repeat(rows, [len(h) for h in hits]), np.concatenate(hits) + low
        gaps = self.gaps[rows, found] + self.lost[rows]
        for k in range(1, len(index.spelled)):
            gaps += np.bitwise_count(index.spelled[k, found] ^ self.spelled[rows, k])
        total = self.size[rows] + index.lens[found]
        bounds = 200.0 * ((total - gaps) // 2) / np.maximum(total, 1)
        open_pairs = (bounds >= least[rows]) & (bounds < above[rows]) & (bounds > 0)
        rows, found = rows[open_pairs], found[open_pairs]
        scores = np.zeros(len(rows))
        short = (self.size[rows] < WIDTH) & (index.lens[found] < WIDTH)
        if short.any():
            self.lines = self.lines or _Lines(self.texts, index.scorer, index.lines.letters, index.lines.ids)
            scores[short] = self.lines.scores(index.lines, rows[short], found[short])
        for k in np.flatnonzero(~short).tolist():
            scores[k] = SCORERS[index.scorer](self.probes[rows[k]], index.keys[found[k]])
        return rows, found, scores


def _dictionary(choices: DataFrame, key_col: str, tie_col: str | None) -> DataFrame:
    tie = F.col(tie_col) if tie_col else F.col(key_col)
    return (
        choices.where(F.col(key_col).isNotNull())
        .groupBy(F.col(key_col).alias("_key"))
        .agg(F.min(tie).alias("_tie"))
    )


def _word_sets(keys: DataFrame, key_col: str) -> DataFrame:
    """Add ``size``, the length of a key's distinct words, and a row for each set of them, ``words``.

    ``shared`` is the length of the set. Keys of more than MOST_WORDS words are left out.
    """
    space, words = F.lit(" "), F.array_sort(token_array(F.col(key_col)))
    grow = lambda sets, word: F.concat(sets, F.transform(sets, lambda s: F.concat(s, space, word)))
    sets = F.array_remove(F.aggregate(words, F.array(F.lit("")), grow), "")
    return (
        keys.where(~_many_words(key_col))
        .select("*", (F.length(F.array_join(words, " "))).alias("size"), F.explode(sets).alias("words"))
        .withColumn("shared", F.length("words") - 1)
    )


def _many_words(key_col: str) -> Column:
    return F.size(token_array(F.col(key_col))) > MOST_WORDS


def _share(size: str) -> Column:
    """Score of the words that two keys share against all words of one of them."""
    return F.lit(200.0) * F.col("shared") / (F.col("shared") + F.col(size))


def _best_by_words(keys: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The best choice of each key by the share that common words have in one of the two."""
    choice = F.struct(F.col("_tie").alias("tie"), F.col("_key").alias("match"))
    sets = _word_sets(dictionary, "_key").groupBy("words").agg(
        F.min(choice).alias("first"), F.min(F.struct("size", choice.alias("choice"))).alias("shortest")
    )
    rows = _word_sets(keys, "key").join(sets, "words").withColumn("other", F.col("shortest.size"))
    found = lambda size, c: F.struct((-_share(size)).alias("score"), F.col(f"{c}.tie").alias("tie"), F.col(f"{c}.match").alias("match"))
    best = F.min(F.least(found("size", "first"), found("other", "shortest.choice"))).alias("b")
    return rows.groupBy("key").agg(best).select("key", "b.match", "b.tie", (-F.col("b.score")).alias("score"))


def _meet(
    keys: DataFrame, dictionary: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], Iterator[tuple]],
    schema: T.StructType, max_chunk_keys: int, max_chunk_chars: int,
) -> DataFrame:
    """Rows that ``search`` finds for each block of ``keys`` in each block of the ``dictionary``.

    The shuffles name their number of partitions: the rows are few for the work they make, so
    adaptive execution would put many blocks into one task.
    """
    n, chars = dictionary.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("_key")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / max_chunk_keys), math.ceil(chars / max_chunk_chars))
    count, spread = keys.count(), 2 * keys.sparkSession.sparkContext.defaultParallelism
    probes = max(1, math.ceil(count / PROBE_BLOCK), min(spread, math.ceil(count / LEAST_PROBES)))
    own = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    tasks = 2 * blocks * probes
    left = keys.withColumn("_p", own("key", probes)).withColumn("_c", every(blocks)).repartition(tasks, "_p", "_c")
    right = dictionary.withColumn("_c", own("_key", blocks)).withColumn("_p", every(probes)).repartition(tasks, "_p", "_c")

    def run(probes: pd.DataFrame, choices: pd.DataFrame) -> pd.DataFrame:
        found = list(search(probes, choices)) if len(probes) and len(choices) else []
        columns = zip(*found) if found else [()] * len(schema)
        return pd.DataFrame({f.name: pd.Series(c, dtype="float64" if f.name == "score" else object) for f, c in zip(schema, columns)})

    return left.groupBy("_p", "_c").cogroup(right.groupBy("_p", "_c")).applyInPandas(run, schema)


def _meet_long(keys: DataFrame, dictionary: DataFrame, *how) -> list[DataFrame]:
    """Rows found where a key or a choice has more than MOST_WORDS words."""
    long_keys, long_choices = keys.where(_many_words("key")), dictionary.where(_many_words("_key"))
    found = [_meet(long_keys, dictionary, *how)] if not long_keys.isEmpty() else []
    return found + ([_meet(keys, long_choices, *how)] if not long_choices.isEmpty() else [])


def best_matches(
    probe: DataFrame,
    probe_col: str,
    choices: DataFrame,
    choice_col: str,
    scorer: str = "ratio",
    tie_col: str | None = None,
    threshold: float | None = None,
    max_chunk_keys: int = DEFAULT_MAX_CHUNK_KEYS,
    max_chunk_chars: int = DEFAULT_MAX_CHUNK_CHARS,
) -> DataFrame:
    """Best choice per distinct probe key.

    Returns ``(key, match, score)``. Without a threshold the best is over all choices:
    the highest score, ties to the smallest ``tie_col`` (default the choice key), and
    ``match`` is null with score 0 only when nothing scores above 0. With a threshold
    only choices reaching it are considered; a key without one gets a null match and
    score 0. ``scorer`` is ``"ratio"`` (Indel) or ``"token_set"``.
    """
    keys = cut_lineage(probe.select(F.col(probe_col).alias("key")).where(F.col("key").isNotNull()).distinct())
    dictionary = cut_lineage(_dictionary(choices, choice_col, tie_col))
    schema = T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("match", T.StringType()),
            T.StructField("tie", dictionary.schema["_tie"].dataType),
            T.StructField("score", T.DoubleType()),
        ]
    )
    if scorer == "token_set":
        easy = _best_by_words(keys, dictionary)
    else:
        same = dictionary.select(F.col("_key").alias("key"), F.col("_key").alias("match"), F.col("_tie").alias("tie"))
        easy = keys.join(same, "key").withColumn("score", F.lit(100.0))
    known = cut_lineage(keys.join(easy, "key", "left").withColumn("score", F.coalesce("score", F.lit(0.0))))

    def search(probes: pd.DataFrame, choices: pd.DataFrame) -> Iterator[tuple]:
        index = _LetterIndex(choices["_key"].tolist(), choices["_tie"].tolist(), scorer)
        for key, best, score in index.best(probes["key"].tolist(), probes["floor"].to_numpy(float)):
            yield key, index.keys[best], index.ties[best], score

    def search_long(probes: pd.DataFrame, choices: pd.DataFrame) -> Iterator[tuple]:
        index = _ChoiceIndex(choices["_key"].tolist(), choices["_tie"].tolist(), scorer)
        for key in probes["key"]:
            best, score = _best_for(index, key, threshold)
            if best is not None:
                yield key, index.keys[best], index.ties[best], float(score)

    floor = F.greatest("score", F.lit(float(threshold or 0))).alias("floor")
    blocks = (schema, max_chunk_keys, max_chunk_chars)
    found = [known, _meet(known.where(F.col("score") < 100).select("key", floor), dictionary, search, *blocks)]
    if scorer == "token_set":
        found += _meet_long(keys, dictionary, search_long, *blocks)
    order = F.struct(-F.col("score"), F.col("match").isNull(), F.col("tie"), F.col("match"))
    best = reduce(DataFrame.unionByName, found).groupBy("key").agg(F.min_by(F.struct("match", "score"), order).alias("b"))
    reached = F.col("b.score") >= F.lit(float(threshold or 0))
    return best.select("key", F.when(reached, F.col("b.match")).alias("match"), F.when(reached, F.col("b.score")).otherwise(0.0).alias("score"))


def pairs_above(
    keys: DataFrame,
    key_col: str,
    threshold: float,
    scorer: str = "token_set",
    max_chunk_keys: int = DEFAULT_MAX_CHUNK_KEYS,
    max_chunk_chars: int = DEFAULT_MAX_CHUNK_CHARS,
) -> DataFrame:
    """Every unordered pair ``(a, b)``, ``a < b``, of distinct keys scoring at least ``threshold``.

    Output ``(a, b, score)``. Every pair is decided exactly; bounds only skip pairs that
    provably score below the threshold.
    """
    distinct_keys = cut_lineage(keys.select(F.col(key_col).alias("key")).where(F.col("key").isNotNull()).distinct())
    dictionary = distinct_keys.select(F.col("key").alias("_key"), F.col("key").alias("_tie"))
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("score", T.DoubleType())])

    def search(probes: pd.DataFrame, choices: pd.DataFrame) -> Iterator[tuple]:
        index = _LetterIndex(choices["_key"].tolist(), choices["_tie"].tolist(), scorer)
        keys = probes["key"].tolist()
        for part, group in index.groups(keys):
            floors, no_top = np.full(len(part), float(threshold)), np.full(len(part), np.inf)
            rows, found, scores = group.near(np.arange(len(part)), floors, floors, no_top)
            for k in np.flatnonzero(scores >= threshold).tolist():
                if (other := index.keys[found[k]]) > (key := keys[part[rows[k]]]):
                    yield key, other, float(scores[k])

    def search_long(probes: pd.DataFrame, choices: pd.DataFrame) -> Iterator[tuple]:
        index = _ChoiceIndex(choices["_key"].tolist(), choices["_tie"].tolist(), scorer)
        for key in probes["key"]:
            for other, score in _pairs_for(index, key, threshold):
                yield key, other, float(score)

    blocks = (schema, max_chunk_keys, max_chunk_chars)
    found = [_meet(distinct_keys, dictionary, search, *blocks)]
    if scorer == "token_set":
        sets = _word_sets(distinct_keys, "key")
        large = sets.withColumn("score", _share("size")).where(F.col("score") >= threshold)
        pairs = large.select("words", "score", "key").join(sets.select("words", F.col("key").alias("other")), "words")
        pairs = pairs.where(F.col("key") != F.col("other"))
        found.append(pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b"), "score"))
        found += _meet_long(distinct_keys, dictionary, search_long, *blocks)
    return reduce(DataFrame.unionByName, found).groupBy("a", "b").agg(F.max("score").alias("score"))


__all__ = ["best_matches", "pairs_above", "lcs_length"]
