"""Toxicity scores: averaged subword embeddings into a linear softmax, in numpy.

A word is the bag of its character n-grams, so a misspelling shares most vectors with
the word it disguises. A passage's vector is the average over its words' n-grams; the
embeddings and the softmax layer are trained jointly on the labels of the documents.
A few words make a document toxic, so a document is scored by its most toxic passage:
its distinct words are taken in order, a few at a time, and each counts once.

With two classes the softmax depends on the embeddings only through one number for
each bucket. Scoring sends these numbers to the tasks, half a MB.

An empty or null text is scored as a passage without words, that is close to 0. With no
labels of both kinds, every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelab.llm import ngrams, samples

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 16
DIMENSIONS = 4
PASSAGE_WORDS = 8
STEPS = 750
BATCH = 128
LEARNING_RATE = 0.1
USUAL_SLOPE = 2.0
DOCUMENTS_PER_LABEL = 1200
TOXIC_FROM = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Score = logistic(slope * (the largest passage value) + offset)."""

    values: np.ndarray
    slope: float
    offset: float


def passages(text: str | None) -> list[str]:
    """The distinct words of a text in order, ``PASSAGE_WORDS`` at a time; one empty passage if none."""
    words = list(dict.fromkeys((text or "").lower().split()))
    return [" ".join(words[k : k + PASSAGE_WORDS]) for k in range(0, len(words), PASSAGE_WORDS)] or [""]


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts, text after text, and where each text's begin."""
    owners, buckets = [], []
    for owner, starts, grams in ngrams.hashed_blocks(texts, GRAM_SIZES, BUCKETS):
        for gram in grams:
            whose = np.repeat(owner, np.diff(np.append(starts, len(gram))))
            owners.append(whose[gram != BUCKETS])
            buckets.append(gram[gram != BUCKETS])
    owned, found = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owned, kind="stable")
    return found[order], np.concatenate(([0], np.cumsum(np.bincount(owned, minlength=len(texts)))))


def _fit_passages(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Adagrad on embeddings and softmax together; returns the log-odds of each bucket."""
    chance = np.random.default_rng(0)
    embeddings = chance.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = chance.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    seen, seen_softmax = np.full(BUCKETS, 1e-8, np.float32), np.full_like(softmax, 1e-8)
    grams, starts = _bags(texts)
    filled = np.flatnonzero(np.diff(starts))
    order = filled[:0]
    for _ in range(STEPS):
        if len(order) < min(BATCH, len(filled)):
            order = np.concatenate([order, chance.permutation(filled)])
        rows, order = order[:BATCH], order[BATCH:]
        sizes = starts[rows + 1] - starts[rows]
        first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        bag = grams[np.arange(sizes.sum()) + np.repeat(starts[rows] - first, sizes)]
        mean = np.add.reduceat(embeddings[bag], first, axis=0) / sizes[:, None]
        odds = mean @ softmax
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(rows)), toxic[rows]] -= 1
        back = np.repeat(error @ softmax.T / sizes[:, None], sizes, axis=0)
        used, which = np.unique(bag, return_inverse=True)
        step = np.stack([np.bincount(which, weights=back[:, d]) for d in range(DIMENSIONS)], axis=1)
        seen[used] += (step**2).mean(axis=1)
        embeddings[used] -= LEARNING_RATE * step / np.sqrt(seen[used])[:, None]
        step = mean.T @ error
        seen_softmax += step**2
        softmax -= LEARNING_RATE * step / np.sqrt(seen_softmax)
    return (embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)


def _largest_passage_values(values: np.ndarray, texts: list[str | None]) -> np.ndarray:
    bags = [passages(text) for text in texts]
    sums, counts = ngrams.sum_rows([p for bag in bags for p in bag], values[:, None], GRAM_SIZES)
    first = np.cumsum([0, *map(len, bags)])[:-1]
    return np.maximum.reduceat(sums[:, 0] / np.maximum(counts, 1), first)


def _calibrate(values: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Logistic regression of the label on one value, weighted to the share of toxic labels.

    A few labels can't tell how steep the curve is; then it stays near ``USUAL_SLOPE``.
    """
    centre, width = values.mean(), values.std() + 1e-9
    x = np.stack([(values - centre) / width, np.ones(len(values))], axis=1)
    weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    usual, pull = np.array([USUAL_SLOPE * width, 0.0]), np.diag([3.0, 0.01])
    beta = usual
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + pull
        step = np.linalg.solve(curve, x.T @ (weight * (toxic - p)) - pull @ (beta - usual))
        beta = beta + np.clip(step, -0.5, 0.5)
    return beta[0] / width, beta[1] - beta[0] * centre / width


def train(texts: list[str], labels: list[int], share: float) -> ToxicityModel:
    """Learn from documents; every fourth one only places the scores. ``share``: toxic ones in the corpus."""
    toxic = np.asarray(labels, dtype=np.int64)
    apart = np.arange(len(texts)) % 4 == 3
    if len({*toxic[~apart]}) < 2 or len({*toxic[apart]}) < 2:
        share = min(max(share, 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, float(np.log(share / (1 - share))))
    bags = [passages(texts[k]) for k in np.flatnonzero(~apart)]
    values = _fit_passages([p for bag in bags for p in bag], np.repeat(toxic[~apart], [*map(len, bags)]))
    placed = _largest_passage_values(values, [texts[k] for k in np.flatnonzero(apart)])
    return ToxicityModel(values, *_calibrate(placed, toxic[apart], share))


def score_texts(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Probability, for each text, that it is labelled toxic."""
    if not texts:
        return np.zeros(0)
    odds = model.slope * _largest_passage_values(model.values, texts) + model.offset
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Double column from 0 to 1 for a text column."""
    shared = model

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            parts = [score_texts(shared, texts[k : k + 256]) for k in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    return scored(F.col(text))


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, learnt from ``labels.toxic`` of the others."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label IN (0, 1)")
    share = known.where(~samples.is_held_out()).agg(F.avg("label")).first()[0] or 0.0
    rows = samples.labelled_texts(docs, known, per_label)
    model = train([r.text for r in rows], [r.label for r in rows], share)
    scored = docs.select("doc_id", samples.is_held_out().alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
