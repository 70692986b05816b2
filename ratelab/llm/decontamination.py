"""Benchmark decontamination by greedy string tiling.

A document that gives away a benchmark item holds the item's words in long runs, though
perhaps in another order. Runs of five words that both share are the seeds that pair a
document with an item. For such a pair the text is searched up to an item's length to
either side of each seed, so that short sentences count too where they were moved. The
longest common run that overlaps no earlier one is marked again and again, found by
Karp-Rabin hashes of all its windows, until no common run of three words is left. The item
is leaked if the marked tiles cover 80 % of it.

Words are compared in lower case, without punctuation. An item of fewer than five words is
too common to be told from ordinary text: only a document with the same words and no others
gives it away. An item without words, a null or empty text and an empty table match nothing.
An item that occurs twice is reported once for each ``item_id``, a repeated document once for
each of its rows.

A benchmark of up to ``BROADCAST_BYTES`` goes to every task. A larger one stays where it is:
a join on the seeds finds the pairs to tile.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED_WORDS = 5
TILE_WORDS = 3
COVERAGE = 0.8
BROADCAST_BYTES = 8_000_000
WORD = re.compile(r"\w+")
PRIME = np.uint64((1 << 31) - 1)
BASES = 1_000_003, 1_618_033_988


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class RollingHash:
    """Karp-Rabin hashes of all windows of a sequence, of any length.

    A window's hash is a polynomial modulo a prime, for two bases at once. The hash of two
    windows in a row follows from theirs, so windows of each power of two are kept and any
    length is put together from them.
    """

    def __init__(self, codes: np.ndarray):
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        self.count = len(codes)
        self.powers = [[mixed % PRIME] * len(BASES)]

    def _joined(self, first: list, second: list, size: int) -> list:
        """Hashes of windows that end with ``size`` words of ``second``."""
        shifts = [np.uint64(pow(base, size, int(PRIME))) for base in BASES]
        return [(a[: len(b)] * shift + b) % PRIME for a, b, shift in zip(first, second, shifts)]

    def windows(self, size: int) -> np.ndarray:
        if size > self.count:
            return np.zeros(0, np.uint64)
        while 2 << len(self.powers) - 1 <= size:
            half, last = 1 << len(self.powers) - 1, self.powers[-1]
            self.powers.append(self._joined(last, [h[half:] for h in last], half))
        found, length = None, 0
        for k, part in enumerate(self.powers):
            if size >> k & 1:
                found = part if found is None else self._joined(found, [h[length:] for h in part], 1 << k)
                length += 1 << k
        return found[0] << np.uint64(31) | found[1]


def _free(marked: np.ndarray, size: int) -> np.ndarray:
    """Where windows begin that hold no marked word."""
    before = np.concatenate(([0], np.cumsum(marked)))
    return np.flatnonzero(before[size:] == before[: max(0, len(before) - size)])


def tile(item: np.ndarray, text: np.ndarray, least: int = TILE_WORDS) -> np.ndarray:
    """Which words of ``item`` greedy tiles of at least ``least`` words common with ``text`` cover."""
    hashes = RollingHash(item), RollingHash(text)
    marked = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)

    def common(size: int) -> tuple[np.ndarray, np.ndarray]:
        places = [_free(m, size) for m in marked]
        windows = [h.windows(size)[p] for h, p in zip(hashes, places)]
        _, first, second = np.intersect1d(*windows, return_indices=True)
        return places[0][first], places[1][second]

    longest = min(len(item), len(text))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:  # a common run of some length has runs of every smaller length in it
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        longest = low
        if longest < least:
            break
        before = marked[0].sum()
        for a, b in zip(*common(longest)):
            if (item[a : a + longest] == text[b : b + longest]).all() and not (
                marked[0][a : a + longest].any() or marked[1][b : b + longest].any()
            ):
                marked[0][a : a + longest] = marked[1][b : b + longest] = True
        if marked[0].sum() == before:  # equal hashes of different runs
            longest -= 1
    return marked[0]


class Benchmark:
    """Items as numbered words, the hashes of their shortest tiles, and where their seeds occur."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.numbers: dict[str, int] = {}
        self.items, self.runs, self.ids, seeds, owners = [], [], [], [], []
        self.short: dict[tuple[str, ...], list[int]] = {}
        for item_id, text in items:
            words = words_of(text)
            if len(words) < SEED_WORDS:
                if words:
                    self.short.setdefault(tuple(words), []).append(item_id)
                continue
            codes = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words])
            hashes = RollingHash(codes)
            windows = np.unique(hashes.windows(SEED_WORDS))
            seeds.append(windows)
            owners.append(np.full(len(windows), len(self.items)))
            self.items.append(codes)
            self.runs.append(hashes.windows(TILE_WORDS))
            self.ids.append(item_id)
        seed, owner = np.concatenate([np.zeros(0, np.uint64), *seeds]), np.concatenate([np.zeros(0, int), *owners])
        order = np.argsort(seed, kind="stable")
        self.seeds, self.owners = seed[order], owner[order]

    def _near(self, k: int, seeds: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Places of the words around ``seeds`` that lie in a shortest tile common with item ``k``."""
        reach = len(self.items[k])
        apart = np.flatnonzero(np.diff(seeds) > 2 * reach + SEED_WORDS) + 1
        around = [
            np.arange(max(0, part[0] - reach), min(len(runs), part[-1] + SEED_WORDS + reach - TILE_WORDS + 1))
            for part in np.split(seeds, apart)
        ]
        places = np.concatenate(around)
        return np.unique(places[np.isin(runs[places], self.runs[k])][:, None] + np.arange(TILE_WORDS))

    def leaks(self, text: str | None) -> list[tuple[int, float]]:
        """``(item_id, coverage)`` of the items that a text gives away."""
        words = words_of(text)
        if len(words) < SEED_WORDS:
            return [(item_id, 1.0) for item_id in self.short.get(tuple(words), [])]
        codes = np.fromiter(map(self.numbers.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        hashes = RollingHash(codes)
        windows, runs = hashes.windows(SEED_WORDS), hashes.windows(TILE_WORDS)
        from_, to = np.searchsorted(self.seeds, windows), np.searchsorted(self.seeds, windows, side="right")
        places = np.flatnonzero(to > from_)
        if not len(places):
            return []
        sizes = (to - from_)[places]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        owner, at = self.owners[np.repeat(from_[places], sizes) + within], np.repeat(places, sizes)
        found = []
        for k in np.unique(owner):
            # One foreign word stands for all that is between the places where tiles can lie.
            near = self._near(k, at[owner == k], runs)
            gaps = np.flatnonzero(np.diff(near) > 1) + 1
            coverage = tile(self.items[k], np.insert(codes[near], gaps, -1)).mean()
            if coverage >= COVERAGE:
                found.append((self.ids[k], float(coverage)))
        return found


LEAKS = "array<struct<item_id: long, coverage: double>>"


def _leaks_of(items: Benchmark) -> Column:
    @F.pandas_udf(LEAKS)
    def leaked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = map(items.leaks, batch)
            yield pd.Series([[{"item_id": i, "coverage": c} for i, c in leaks] for leaks in found], dtype=object)

    # A deterministic function would run once more for the filter that goes with an explode.
    return leaked.asNondeterministic()(F.col("text"))


def _seeds(texts: pd.Series) -> pd.Series:
    """The distinct runs of ``SEED_WORDS`` words of each text; of a shorter text, all its words."""

    def of(text: str | None) -> list[str]:
        words = words_of(text)
        if len(words) < SEED_WORDS:
            return [" ".join(words)] if words else []
        return list(dict.fromkeys(map(" ".join, zip(*(words[k:] for k in range(SEED_WORDS))))))

    return texts.map(of)


def _pair_leaks(item_ids: pd.Series, items: pd.Series, texts: pd.Series) -> pd.Series:
    found = (Benchmark([(i, item)]).leaks(text) for i, item, text in zip(item_ids, items, texts))
    return pd.Series([[{"item_id": i, "coverage": c} for i, c in leaks] for leaks in found], dtype=object)


def _joined_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``text_key, leaks`` of each distinct text that shares a seed with an item and gives it away."""
    texts = docs.where(F.col("text").isNotNull()).select(_text_key(), "text").dropDuplicates(["text_key"])
    items = benchmark.select(F.xxhash64("item_id", "text").alias("item_key"), "item_id", F.col("text").alias("item"))
    items = items.where(F.col("item").isNotNull())
    seeds, pair_leaks = F.pandas_udf(_seeds, "array<string>"), F.pandas_udf(_pair_leaks, LEAKS).asNondeterministic()
    pairs = (
        texts.select("text_key", F.explode(seeds("text")).alias("seed"))
        .join(items.select("item_key", F.explode(seeds("item")).alias("seed")), "seed")
        .select("text_key", "item_key")
        .distinct()
    )
    tiled = pairs.join(items.distinct(), "item_key").join(texts, "text_key")
    found = tiled.select("text_key", F.inline(pair_leaks("item_id", "item", "text")))
    return found.groupBy("text_key").agg(F.collect_list(F.struct("item_id", "coverage")).alias("leaks"))


def _text_key() -> Column:
    return F.sha2("text", 256).alias("text_key")


def with_leaks(docs: DataFrame, benchmark: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` as ``document``, with the array ``leaks`` of the benchmark
    items (``item_id``, ``coverage``) that its ``text`` gives away."""
    document = docs.select(F.struct("*").alias("document"), "text")
    if (benchmark.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) <= broadcast_bytes:
        rows = benchmark.select("item_id", "text").distinct().collect()
        items = Benchmark(sorted(((r.item_id, r.text) for r in rows), key=str))
        return document.select("document", _leaks_of(items).alias("leaks"))
    joined = document.withColumn("text_key", _text_key()).join(_joined_leaks(docs, benchmark), "text_key", "left")
    return joined.select("document", F.coalesce("leaks", F.array().cast(LEAKS)).alias("leaks"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``doc_id, item_id, coverage`` for every document that gives away a benchmark item."""
    found = with_leaks(docs.select("doc_id", "text"), benchmark, broadcast_bytes)
    return found.select("document.doc_id", F.inline("leaks"))
