"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams by language in a bounded sample of labelled documents and
turns them into a matrix of log-probabilities, one row for each hash bucket. Scoring
sends that matrix (a few MB) to every task and sums its rows over each text's n-grams.

A null text, and one without any letter, has the language ``und`` and score 0. So has
every text if nothing was there to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelab.llm import ngrams, samples

UNDETERMINED = "und"
GRAM_SIZES = (1, 2, 3)
BUCKETS = 1 << 15
DOCUMENTS_PER_LANGUAGE = 1000


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities[bucket, k]`` belongs to ``languages[k]``."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train(texts: list[str], languages: list[str]) -> LanguageModel:
    """Naive Bayes with add-one-half smoothing and equal priors.

    The sample is drawn by language, so its shares say nothing about the corpus.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    counts = [
        ngrams.count_grams([t for t, of in zip(texts, languages, strict=True) if of == name], GRAM_SIZES, BUCKETS)
        for name in names
    ]
    smooth = np.stack(counts, axis=1) + 0.5
    return LanguageModel(
        names, np.full(len(names), -np.log(len(names))), np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
    )


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    sums, _ = ngrams.sum_rows(texts, model.log_probabilities, GRAM_SIZES)
    sums += model.log_priors
    best = sums.argmax(axis=1)
    scores = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
    known = np.fromiter(map(has_letter, texts), dtype=bool, count=len(texts))
    return [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known, strict=True)], scores * known


def language(model: LanguageModel, text: str = "text") -> Column:
    """Struct column ``lang_pred, score`` of a text column."""
    shared = model

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = predict(shared, batch.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return predicted(F.col(text))


def with_letter(text: str = "text") -> Column:
    """Boolean column: whether a text has a letter, so that it can have a language."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(has_letter).astype(bool)

    return found(F.col(text))


def train_on(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``per_language`` documents of each value of ``lang``."""
    rows = samples.labelled_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)
    return train([r.text for r in rows], [r.label for r in rows])


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document, learnt from the others' ``lang``."""
    found = docs.select("doc_id", language(train_on(docs)).alias("found"))
    return found.select("doc_id", samples.is_held_out().alias("held_out"), "found.lang_pred", "found.score")
