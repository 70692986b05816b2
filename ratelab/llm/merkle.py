"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Each row is a leaf, the digest of its values. The leaves of a source ascend by id; every
sixteen in a row become one node, the digest of their digests, until one node is left. The
sources' nodes are joined to one root in the same way. Whoever has the root can check a row
with the digests of its neighbours on the way up, and needs no other row.

The tree is stored as records from a node's digest to those of its children. Proofs are found
from the root downwards: the requests for all leaves start at the root, follow the record of
the digest they are at, and at each step turn to the child that the next digit of the leaf's
rank (in base sixteen) names, keeping the other children. What was kept is reversed, as a
proof is read from the leaf to the root. Requests for leaves below the same node are one row
until they part, so the upper levels cost little.

Ranks come from a range partitioning of the ids, so that no source is sorted in one task. Rows
with one id are ordered by their digests; a null id comes first. A null value has a mark of
its own, other than that of an empty text. Equal rows are leaves of their own. An empty table
has no root and gives no rows. Columns not named are left alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelab.llm.stored import stored

FANOUT = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def framed(value: Column) -> Column:
    """A value with its length in bytes, so that no two rows give the same sequence; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``rank`` from 0 within their ``tree``, and the number ``n`` of its nodes."""
    in_order = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The number holds the partition in its upper bits and the row's place there in the lower 33.
    placed = stored(in_order.withColumn("place", F.monotonically_increasing_id()), "ranked-nodes")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        "tree",
        "part",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("n"),
    )
    return placed.join(starts, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop(
        "part", "place", "shift"
    )


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees above their leaves: ``tree, rank, n, digest, children``, each stored.

    ``leaves`` has ``tree, rank, n, digest``. A tree of one leaf is not on any level.
    """
    levels, below = [], leaves
    largest = leaves.agg(F.max("n")).first()[0] or 0
    while largest > 1:
        ordered = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        groups = below.where("n > 1").groupBy(
            "tree", F.shiftright("rank", 4).alias("rank"), F.shiftright(F.col("n") + (FANOUT - 1), 4).alias("n")
        )
        nodes = groups.agg(ordered["digest"].alias("children"))
        below = stored(nodes.withColumn("digest", digest(F.array_join("children", ""))), "tree-level")
        levels.append(below)
        largest = -(-largest // FANOUT)
    return levels


def _others(children: Column, at: Column) -> Column:
    """The digests on either side of a node among the children of its parent."""
    return F.struct(
        F.array_join(F.slice(children, 1, at), "").alias("before"),
        F.array_join(F.slice(children, at + 2, FANOUT), "").alias("after"),
    )


def descend(requests: DataFrame, records: DataFrame, height: int) -> DataFrame:
    """One step down for the requests at ``height``; the others stay where they are.

    ``requests`` has ``tree, height, rank, digest, path, subroot``; ``records`` are the nodes at that height.
    """
    known = records.select("digest", "children").dropDuplicates(["digest"])
    here = requests.where(F.col("height") == height).join(known, "digest")
    steps = here.select("*", F.posexplode("children").alias("at", "child"))
    below = steps.select(
        "tree",
        (F.col("height") - 1).alias("height"),
        (F.col("rank") * FANOUT + F.col("at")).alias("rank"),
        F.col("child").alias("digest"),
        F.concat("path", F.array(_others(F.col("children"), F.col("at")))).alias("path"),
        "subroot",
    )
    return requests.where(F.col("height") != height).unionByName(below)


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree, height, digest`` of the last node of each tree."""
    roots = leaves.where("n = 1").select("tree", F.lit(0).alias("height"), "digest")
    for height, level in enumerate(levels, 1):
        roots = roots.unionByName(level.where("n = 1").select("tree", F.lit(height).alias("height"), "digest"))
    return roots


def prove_rows(docs: DataFrame, present_text: str = "text") -> DataFrame:
    """The manifest of ``docs``, and whether it proves each row as it is now, with ``present_text``.

    Columns: ``doc_id, leaf, subroot`` (of its source), ``root, proof_sha256`` (digest of the
    neighbours' digests, from leaf to root), ``folded_root`` (from the present row and those
    digests) and ``verified`` (whether that is the root).
    """
    values = [framed(F.col(c)) for c in LEAF_COLUMNS[:-1]]
    source, now = F.col("source").cast("string"), F.col(present_text)
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"),  # null before all others
        "doc_id",
        digest(*values, framed(F.col("text"))).alias("digest"),
        F.when(~now.eqNullSafe(F.col("text")), digest(*values, framed(now))).alias("present"),
    )
    # Stored first, as a range partitioning looks at its input twice.
    leaves = ranked(stored(rows, "row-digests"), ["doc_id", "digest"])
    levels = grow(leaves)
    sources = _roots(leaves, levels).withColumnRenamed("tree", "source").withColumn("tree", F.lit(""))
    tops = ranked(sources, ["source"])
    upper = grow(tops)
    root = _roots(tops.drop("height"), upper).first()

    requests = docs.sparkSession.createDataFrame(
        [("", root.height, 0, root.digest, [], None)] if root else [],
        "tree string, height int, rank long, digest string, path array<struct<before: string, after: string>>, subroot string",
    )
    for height in range(len(upper), 0, -1):
        requests = descend(requests, upper[height - 1], height)
    requests = requests.select("rank", "path").join(tops, "rank").select(
        F.col("source").alias("tree"), "height", F.lit(0).cast("long").alias("rank"), "digest", "path",
        F.col("digest").alias("subroot"),
    )
    for height in range(len(levels), 1, -1):
        requests = descend(requests, levels[height - 1], height)

    if levels:
        records = levels[0].select("digest", "children").dropDuplicates(["digest"])
        requests = requests.join(records, "digest", "left")
    else:
        requests = requests.withColumn("children", F.lit(None).cast("array<string>"))
    found = leaves.withColumn("parent", F.shiftright("rank", 4)).join(
        requests.select("tree", F.col("rank").alias("parent"), "children", "path", "subroot"), ["tree", "parent"]
    )
    last = F.array(_others(F.col("children"), (F.col("rank") % FANOUT).cast("int")))
    path = F.reverse(F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", last)))
    proved = found.select("doc_id", "digest", "present", "subroot", path.alias("path"))
    folded = F.aggregate(
        "path", F.coalesce("present", "digest"), lambda below, side: digest(side["before"], below, side["after"])
    )
    neighbours = F.transform("path", lambda side: F.concat(side["before"], side["after"]))
    return proved.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root.digest if root else None).cast("string").alias("root"),
        F.sha2(F.array_join(neighbours, ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
