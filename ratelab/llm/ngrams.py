"""Hashed character n-grams of many texts at once, in numpy.

An n-gram lies inside one word but may take in the white space on either side of
it, so ``" th"`` and ``"th"`` differ as a word's start and its middle do. Letters
are lower-cased. Texts are worked through in blocks of bounded size; a longer text
is cut at white space and its sums are added up, so memory doesn't grow with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_CHARS = 1 << 19


def _pieces(texts: Iterable[str | None]) -> Iterator[tuple[int, str]]:
    for k, text in enumerate(texts):
        text = (text or "").lower()
        at = 0
        while len(text) - at > BLOCK_CHARS:
            cut = max(text.rfind(" ", at, at + BLOCK_CHARS), text.rfind("\n", at, at + BLOCK_CHARS))
            cut = cut if cut > at else at + BLOCK_CHARS
            yield k, text[at:cut]
            at = cut
        yield k, text[at:] if at else text


def _blocks(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    owners: list[int] = []
    block: list[str] = []
    size = 0
    for k, piece in _pieces(texts):
        if block and size + len(piece) > BLOCK_CHARS:
            yield owners, block
            owners, block, size = [], [], 0
        owners.append(k)
        block.append(piece)
        size += len(piece) + 1
    if block:
        yield owners, block


def hashed_blocks(
    texts: Iterable[str | None], sizes: tuple[int, ...], buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Yield ``(owners, starts, grams)`` for each block of texts.

    ``owners[j]`` is the position in ``texts`` of the block's j-th piece, whose
    n-grams begin at ``starts[j]`` in each array of ``grams`` (one array for each of
    ``sizes``). A value is a bucket, or ``buckets`` where no n-gram begins. ``buckets``
    is a power of two.
    """
    shift = np.uint32(32 - int(buckets).bit_length() + 1)
    for owners, block in _blocks(texts):
        joined = "\n" + "\n".join(block) + "\n" * max(sizes)
        chars = np.frombuffer(bytearray(joined.encode("utf-32-le", "replace")), dtype=np.uint32)
        n_all = len(joined) - max(sizes) + 1
        space = (chars == 32) | ((chars >= 9) & (chars <= 13)) | (chars == 160)
        chars[space] = 32
        lengths = np.fromiter(map(len, block), dtype=np.int64, count=len(block)) + 1
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        code = chars[:n_all] * np.uint32(0x9E3779B1)
        inner = np.zeros(n_all, dtype=bool)
        grams = []
        for n in range(1, max(sizes) + 1):
            if n > 1:
                code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA77) + chars[n - 1 : n - 1 + n_all]
            if n > 2:
                inner = inner | space[n - 2 : n - 2 + n_all]
            if n in sizes:
                none = inner if n > 2 else space[:n_all] & space[n - 1 : n - 1 + n_all]
                mixed = (code ^ (code >> np.uint32(16))) * np.uint32(0xC2B2AE3D)
                bucket = (mixed >> shift).astype(np.int32)
                bucket[none] = buckets
                grams.append(bucket)
        yield np.asarray(owners), starts, grams


def sum_rows(texts: list[str | None], table: np.ndarray, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the sum of ``table``'s rows over its n-grams, and their number.

    ``table`` has one row for each bucket; a text without n-grams gives zeros.
    """
    buckets = len(table)
    columns = [np.append(column, np.zeros(1, table.dtype)) for column in table.T]
    sums = np.zeros((len(texts), table.shape[1]))
    counts = np.zeros(len(texts), dtype=np.int64)
    for owners, starts, grams in hashed_blocks(texts, sizes, buckets):
        for bucket in grams:
            for k, column in enumerate(columns):
                np.add.at(sums[:, k], owners, np.add.reduceat(column[bucket], starts, dtype=np.float64))
            np.add.at(counts, owners, np.add.reduceat(bucket != buckets, starts, dtype=np.int64))
    return sums, counts


def count_grams(texts: list[str | None], sizes: tuple[int, ...], buckets: int) -> np.ndarray:
    """How often each bucket occurs in all the texts together."""
    total = np.zeros(buckets + 1, dtype=np.int64)
    for _, _, grams in hashed_blocks(texts, sizes, buckets):
        for bucket in grams:
            total += np.bincount(bucket, minlength=buckets + 1)
    return total[:buckets]
