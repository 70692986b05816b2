"""Quality scores by a vote of the most similar labelled documents.

A text is reduced to its shape first: letters only say whether they are capitals, digits are all
alike, and a word that repeats the one before it becomes a mark of its own. So the scores rest on
how a text is written, in any language, and not on its topic. The shape's character n-grams,
weighted by their rarity, are projected to the few directions in which the labelled documents
differ most (latent semantic analysis). A bounded sample of labelled vectors goes to every task,
half a MB. There each text's cosine with all of them is computed exactly, in blocks, and its
nearest neighbours vote with weights that rise with their similarity.

A null or empty text, which is like no other, has the share of good documents among the labels as
its score. So has every text if all labels are alike or, with no labels at all, a score of one half.
Repeated documents are scored alike. An empty table gives no rows.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelab.llm import ngrams, samples

GRAM_SIZES = (1, 2, 3)
BUCKETS = 1 << 11
DIMENSIONS = 32
NEIGHBOURS = 15
SHARPNESS = 4
BLOCK_TEXTS = 64
DOCUMENTS_PER_LABEL = 1000
GOOD_FROM = 0.3


def _shapes_of_characters() -> bytes:
    kinds = bytearray(range(256))
    for code in range(256):
        character = chr(code)
        if character.isalpha():
            kinds[code] = ord("u" if character.isupper() else "a")
        elif character.isdigit():
            kinds[code] = ord("0")
    return bytes(kinds)


SHAPES = _shapes_of_characters()


def shape(text: str | None) -> str:
    """The text with letters, digits and repeated words made alike; other scripts count as small letters."""
    codecs.register_error("small-letters", lambda error: ("a" * (error.end - error.start), error.end))
    words = (text or "").split(" ")
    marked = " ".join(["=" if word and word == last else word for word, last in zip(words, [None, *words])])
    return marked.encode("latin-1", "small-letters").translate(SHAPES).decode("latin-1")


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """How often each n-gram bucket occurs in each text's shape, a row for each text."""
    width = BUCKETS + 1
    counts = np.zeros(len(texts) * width, dtype=np.int64)
    for owners, starts, grams in ngrams.hashed_blocks(map(shape, texts), GRAM_SIZES, BUCKETS):
        for bucket in grams:
            rows = np.repeat(owners * width, np.diff(np.append(starts, len(bucket))))
            counts += np.bincount(rows + bucket, minlength=len(counts))
    return counts.reshape(-1, width)[:, :BUCKETS]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * rarity)


@dataclass(frozen=True)
class LabelledSpace:
    """Labelled documents as unit vectors, with what places another text among them."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    share: float


def fit(texts: list[str], good: list[int], share: float) -> LabelledSpace:
    """``share``: of good documents among all labelled ones, which the sample needn't have."""
    blocks = [gram_counts(texts[k : k + BLOCK_TEXTS]) for k in range(0, len(texts), BLOCK_TEXTS)]
    counts = np.concatenate([np.zeros((0, BUCKETS), np.int64), *blocks])
    rarity = 1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))
    weighted = _weighted(counts, rarity)
    _, directions = np.linalg.eigh(weighted.T @ weighted)  # in the order of how much they explain
    directions = directions[:, -DIMENSIONS:].astype(np.float32)
    vectors = _unit(weighted @ directions).astype(np.float32)
    return LabelledSpace(rarity.astype(np.float32), directions, vectors, np.asarray(good, np.float64), share)


def vote(space: LabelledSpace, vectors: np.ndarray) -> np.ndarray:
    """Share of good documents among the nearest labelled ones, weighted by similarity."""
    if len(set(space.good.tolist())) < 2:
        return np.full(len(vectors), space.share)
    cosines = vectors @ space.vectors.T
    count = min(NEIGHBOURS, len(space.good))
    nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
    weights = np.clip(np.take_along_axis(cosines, nearest, axis=1), 0, 1).astype(np.float64) ** SHARPNESS
    doubt = 1e-6  # decides only where no labelled document is similar
    return ((weights * space.good[nearest]).sum(axis=1) + doubt * space.share) / (weights.sum(axis=1) + doubt)


def score_texts(space: LabelledSpace, texts: list[str | None]) -> np.ndarray:
    """Probability, for each text, that it is labelled good."""
    scores = [np.zeros(0)]
    for k in range(0, len(texts), BLOCK_TEXTS):
        weighted = _weighted(gram_counts(texts[k : k + BLOCK_TEXTS]), space.rarity)
        scores.append(vote(space, _unit(weighted @ space.directions)))
    return np.concatenate(scores)


def quality(space: LabelledSpace, text: str = "text") -> Column:
    """Double column from 0 to 1 for a text column."""
    shared = space

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(score_texts(shared, batch.tolist()))

    return scored(F.col(text))


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, learnt from ``labels.quality`` of the others.

    At most ``per_label`` documents of each label are the neighbours to choose from.
    """
    held_out = samples.is_held_out(parts=5, part=0)
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label IN (0, 1)")
    share = known.where(~held_out).agg(F.avg("label")).first()[0]
    rows = samples.labelled_texts(docs, known, per_label, held_out)
    space = fit([r.text for r in rows], [r.label for r in rows], 0.5 if share is None else share)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(space).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
