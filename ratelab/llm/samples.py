"""Labelled documents to learn from: a split by id and a sample of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


SAMPLE_BYTES = 64_000_000
MOST_LABELS = 200


def is_held_out(doc_id: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """True for the one of ``parts`` shares of the ids that models never learn from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int,
    held_out: Column | None = None,
    sample_bytes: int = SAMPLE_BYTES,
    most_labels: int = MOST_LABELS,
) -> list[Row]:
    """At most ``per_label`` rows ``(doc_id, label, text)`` for each label, held-out ids left out.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``; rows
    with a null in any of them are left out. The ids are chosen by their hash from the
    narrow labels first, so only the chosen texts leave the scan. An id with several labels
    takes the least of them, one with several texts the first in order.

    The sample is as small at any size of the tables: it has the ``most_labels`` commonest
    labels, and of each label's texts, in the order of their hash, those that fit an equal
    share of ``sample_bytes``. Longer ones are passed over.

    A label's ids are thinned by another part of their hash, to a few times the number
    wanted, before they are ranked, so that a common label doesn't fill one task.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    held_out = is_held_out() if held_out is None else held_out
    known = labels.select("doc_id", "label").where(
        F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out
    )
    share = F.lit(4.0 * per_label + 50) / F.col("count")
    counts = known.groupBy("label").count().orderBy(F.desc("count"), "label").limit(most_labels)
    chosen = (
        known.join(F.broadcast(counts), "label")
        .where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_label)
        .select("doc_id", "label")
    )
    share_bytes = F.lit(sample_bytes) / F.lit(max(1, chosen.select("label").distinct().count()))
    texts = (
        docs.select("doc_id", "text")
        .where(F.octet_length("text") <= share_bytes)
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(order))
        .where(F.col("bytes") <= share_bytes)
    )
    return sorted(texts.select("doc_id", "label", "text").collect())
