"""Near-duplicates by SimHash fingerprints, found in BK-trees.

Three-word shingles vote on the 64 bits of a document's fingerprint. Fingerprints that
differ in at most two bits are linked, and linked documents form a component.

The distinct fingerprints are dealt into shards, one BK-tree each. Cut into four parts of
16 bits, two fingerprints within two bits of each other agree in two parts at least, so
each goes to the six shards named by a pair of its parts, and every link lies whole in
some shard. A shard holds distinct fingerprints with 32 bits in common; copies of a text
never add to it. Where variations of one template crowd a shard, it is divided by the same
rule: its other 32 bits are cut into four parts, of which two fingerprints again share two.
With 48 bits in common no shard has more than 65,536 fingerprints. A tree returns stars, not pairs, and Spark joins the stars of all
shards into components.

Null and empty texts have no shingles and the fingerprint 0. A null id joins its component
but never names it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelab.llm import bktree
from ratelab.llm.components import least_members
from ratelab.llm.stored import stored

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
PARTS = 4
PAIRS = list(combinations(range(PARTS), 2))
SHARD_PRINTS = 8192
BLOCK_BYTES = 1 << 20


def _word_runs(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text in runs that overlap by all but one word of a shingle."""
    at, carried = 0, []
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        carried += data[at:end].split()
        yield carried
        at, carried = end, carried[1 - SHINGLE_WORDS :]


def fingerprint(text: str | None) -> int:
    """SimHash of a text as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    votes, shingles, words = np.zeros(64, dtype=np.int64), 0, []
    for words in _word_runs((text or "").encode("utf-8", "replace").lower()):
        count = len(words) - SHINGLE_WORDS + 1
        if count > 0:
            joined = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS))))
            codes = np.fromiter(map(xxh64_intdigest, joined, repeat(SEED)), dtype="<u8", count=count)
            votes += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            shingles += count
    if not shingles:
        code = xxh64_intdigest(b" ".join(words), SEED) if words else 0
    else:
        code = int(np.packbits(2 * votes > shingles, bitorder="little").view("<u8")[0])
    return code - (1 << 64) if code >> 63 else code


@F.pandas_udf(T.LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(text) for text in texts], dtype="int64")


def _shard_keys(code: Column, size: int) -> Column:
    """One key for each pair of the parts of ``size`` bits: the pair's number, its bits and the other bits."""
    width = size // PARTS

    def bits(i: int, j: int) -> Column:
        low, high = (F.shiftrightunsigned(code, k * width).bitwiseAND((1 << width) - 1) for k in (j, i))
        return F.shiftleft(high, width) + low

    others = [[k for k in range(PARTS) if k not in pair] for pair in PAIRS]
    return F.array(*(
        F.struct(F.lit(n).alias("pair"), bits(*pair).alias("bits"), bits(*rest).alias("rest"))
        for n, (pair, rest) in enumerate(zip(PAIRS, others))
    ))


def _shards(distinct: DataFrame) -> DataFrame:
    """``pair, bits, code``: each ``code`` under the keys of all its shards, crowded ones divided."""
    shards = distinct.select("code", F.inline(_shard_keys(F.col("code"), 64)))
    # At most one row for every SHARD_PRINTS rows of the shards.
    crowded = shards.groupBy("pair", "bits").count().where(F.col("count") > SHARD_PRINTS)
    whole = F.array(F.struct(F.lit(len(PAIRS)).alias("pair"), F.lit(0).cast("long").alias("bits"), F.col("rest")))
    parts = F.when(F.col("count").isNull(), whole).otherwise(_shard_keys(F.col("rest"), 32))
    return (
        shards.join(F.broadcast(crowded), ["pair", "bits"], "left")
        .select("pair", "bits", "code", F.explode(parts).alias("part"))
        .select(
            (F.col("pair") * (len(PAIRS) + 1) + F.col("part.pair")).alias("pair"),
            (F.shiftleft("bits", 16) + F.col("part.bits")).alias("bits"),
            "code",
        )
    )


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link the fingerprints of each shard; rows come sorted by shard, which may span batches."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        edge = (rows["pair"].diff() != 0) | (rows["bits"].diff() != 0)
        starts = [*np.flatnonzero(edge.to_numpy()), len(rows)]
        codes = rows["code"].to_numpy()
        found = []
        for first, last in zip(starts, starts[1:]):
            if last - first > 1:
                shard = codes[first:last].view(np.uint64)
                least = bktree.group_within(shard, RADIUS)
                found.append(np.stack([shard, least], axis=1)[shard != least])
        pairs = np.concatenate([np.zeros((0, 2), np.uint64), *found]).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = (batch["pair"] == batch["pair"].iloc[-1]) & (batch["bits"] == batch["bits"].iloc[-1])
        if last.all() and held and (held[-1][["pair", "bits"]].iloc[-1] == batch[["pair", "bits"]].iloc[0]).all():
            held.append(batch)
            continue
        yield search(pd.concat([*held, batch[~last]]))
        held = [batch[last]]
    if held:
        yield search(pd.concat(held))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the least ``doc_id`` that
    links lead to, the document's own included.
    """
    prints = stored(docs.select("doc_id", _fingerprints("text").alias("code")), "fingerprints")
    distinct = prints.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    shards = _shards(distinct).repartition("pair", "bits").sortWithinPartitions("pair", "bits")
    links = least_members(shards.mapInPandas(_stars, "a long, b long"))
    groups = distinct.join(links, distinct["code"] == links["a"], "left").select(
        "code", "first_id", F.coalesce("b", "code").alias("component")
    )
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = groups.join(named, "component").select("code", "component_id")
    return prints.join(components, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
