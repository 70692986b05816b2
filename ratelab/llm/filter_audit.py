"""How filters interact: what each removes, and would remove, in every order of applying them.

One table of failing ids is stored for each filter. For the filters applied so far (a prefix of
an order), the ids that fail the next filter are split by two joins with the ids that the prefix
has removed: a left-anti join gives the removals of the next filter, and what is left of its
table, by a left-semi join, is redundant there. Which filters came before decides this, not
their order, so each set of earlier filters is looked at once and serves all orders that begin
with it. Survivors are all documents less the removals so far.

Only the ids of failing documents are joined, on the id and the set together, so that no key is
frequent. Counts come for each part of the corpus; a null part is the empty string. Each row is a
document of its own, even if ids repeat or are null. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelab.llm.stored import stored

MEASURES = "words long, distinct_words long, capitals long"


def word_measures(text: Column) -> Column:
    """Struct of ``MEASURES``; words are separated by ASCII white space, capitals are ``A-Z``."""

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        capitals = bytes(range(ord("A"), ord("Z") + 1))
        for batch in batches:
            rows = []
            for content in batch:
                words = content.split()  # of bytes: only the six ASCII white-space characters separate
                rows.append((len(words), len(set(words)), len(content) - len(content.translate(None, capitals))))
            yield pd.DataFrame(rows, columns=["words", "distinct_words", "capitals"], dtype="int64")

    return measured(text.cast("binary"))


def standard_failures(docs: DataFrame) -> DataFrame:
    """``row`` (a number of its own), ``doc_id, lang, failed`` of every document; ``failed`` holds the letters of the filters it fails.

    A: fewer than 200 words. B: under half of the words are distinct. C: over 3 % of the
    characters are capitals. D: a symbol of ``#$%&*|``. E: the text of a document with a smaller id.
    A null text is an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "lang",
        F.sha2(text, 256).alias("content"),
        F.length(text).alias("chars"),
        text.rlike("[#$%&*|]").alias("symbols"),
        word_measures(text).alias("m"),
    )
    own = {
        "A": F.col("m.words") < 200,
        "B": 100 * F.col("m.distinct_words") < 50 * F.col("m.words"),
        "C": 100 * F.col("m.capitals") > 3 * F.col("chars"),
        "D": F.col("symbols"),
    }
    failed = F.array_compact(F.array(*(F.when(fails, F.lit(name)) for name, fails in own.items())))
    judged = stored(measured.select("row", "doc_id", "lang", "content", failed.alias("failed")), "judged-documents")
    # A text's first id passes and all later ones fail: the join is on both, so no text is a hot key.
    first = judged.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copies = F.when(F.col("is_first").isNull() & F.col("doc_id").isNotNull(), F.array(F.lit("E")))
    return judged.join(first, ["content", "doc_id"], "left").select(
        "row", "doc_id", "lang", F.concat("failed", F.coalesce(copies, F.array().cast("array<string>"))).alias("failed")
    )


def _orders(docs: DataFrame, filters: str) -> DataFrame:
    """``filter_order, step, filter, earlier``: every order of the filters, step by step."""
    rows = [
        ("".join(order), step, name, "".join(sorted(order[: step - 1])))
        for order in permutations(filters)
        for step, name in enumerate(order, 1)
    ]
    return docs.sparkSession.createDataFrame(rows, "filter_order string, step int, filter string, earlier string")


def audit(judged: DataFrame, labels: DataFrame, filters: str, part: str = "lang") -> DataFrame:
    """Counts for each part, order of the filters (one letter each) and step.

    ``judged`` has ``row`` (unique), ``doc_id``, ``failed`` and the ``part``, ``labels`` has ``doc_id, quality, toxic``
    (of several rows for an id, the greatest values count). Columns: ``part, filter_order, step,
    kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``.
    """
    known = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(c) == 1, F.lit(False)).alias(c) for c in ("quality", "toxic")))
    rows = judged.select("row", "doc_id", F.coalesce(part, F.lit("")).alias("part"), "failed")
    documents = stored(rows.join(known, "doc_id", "left").drop("doc_id"), "audited-documents")
    failing = documents.select("row", "part", "quality", "toxic", F.explode("failed").alias("filter"))
    # One folder, that is one id table, for each filter.
    tables = stored(failing, "failing-ids", partition_by="filter")

    orders = _orders(judged, filters)
    earlier = orders.select("filter", "earlier").distinct()
    sets = ["".join(s) for size in range(1, len(filters)) for s in combinations(sorted(filters), size)]
    within = judged.sparkSession.createDataFrame([(s, f) for s in sets for f in s], "earlier string, filter string")
    candidates = tables.join(F.broadcast(earlier), "filter")
    gone = tables.select("row", "filter").join(F.broadcast(within), "filter").select("row", "earlier")
    removed = candidates.join(gone, ["row", "earlier"], "left_anti")
    redundant = candidates.join(gone, ["row", "earlier"], "left_semi")

    key = ["part", "filter", "earlier"]
    steps = removed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("removed"),
        F.count_if("quality").alias("good_lost"),
        F.count_if("toxic").alias("toxic_lost"),
    )
    steps = steps.join(redundant.groupBy(*key).agg(F.count(F.lit(1)).alias("redundant")), key, "full")
    parts = documents.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))
    counts = ["removed", "redundant", "good_lost", "toxic_lost"]
    table = parts.join(F.broadcast(orders)).join(steps, key, "left").fillna(0, counts)

    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    of_filter = Window.partitionBy("part", "filter")
    alone = F.max(F.when(F.length("earlier") == len(filters) - 1, F.col("removed"))).over(of_filter)
    return table.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        "redundant",
        alone.alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(of_filter).alias("shapley"),
    )
