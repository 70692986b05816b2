"""Quality rules as a ledger: each rule is evaluated once, each policy is a bit mask.

``rule_ledger`` stores the measurements of every text and one bit for each rule that it
fails. Which rules count is decided afterwards: a policy keeps the documents whose
failures share no bit with its mask, and ``ablate`` says from the stored bits alone what
each rule of a policy costs. A new policy never reads the texts again.

Words are runs of characters other than ASCII white space. A null or empty text has no
words and fails ``few_words``. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WINDOW = 8

#: Rules in bit order: a text fails where the SQL condition over its measurements holds.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_capitals > word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}
BASE_RULES = ("few_words", "repeated_windows")


def mask_of(*rules: str) -> int:
    """The bit mask of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    def keeps(self, failures: str = "failures") -> Column:
        return F.col(failures).bitwiseAND(F.lit(mask_of(*self.rules))) == 0


STANDARD = Policy("2", tuple(RULES))


def _repeat_words(starts: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that begin at the sorted ``starts``."""
    steps = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns in ``keep`` (default ``doc_id``) and the measurements of each text."""
    kept = [F.col(c) for c in (["doc_id"] if keep is None else keep)]
    body = F.coalesce(F.col(text), F.lit(""))
    inner = F.struct(*kept).alias("kept")
    split = docs.select(
        inner,
        F.array_remove(F.split(body, SPACES), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("lines"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace(body, r"\P{Lu}+", "")).alias("n_capitals"),
    )
    counted = split.select(
        "kept",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        "n_capitals",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    begins = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(1), F.col("n_words") - (WINDOW - 1)))
    windows = counted.withColumn(
        "windows", F.transform(begins, lambda at: F.xxhash64(F.slice("hashes", at, WINDOW)))
    ).drop("hashes")
    # Only texts that repeat a window have theirs sorted, so that equal ones lie side by side.
    pairs = F.transform("windows", lambda code, at: F.struct(code.alias("code"), at.alias("at")))
    ordered = windows.withColumn(
        "ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(pairs))
    ).drop("windows")
    found = F.filter(
        "ordered",
        lambda pair, k: (pair.code == F.get("ordered", k - 1).code) | (pair.code == F.get("ordered", k + 1).code),
    )
    repeated = ordered.withColumn("starts", F.sort_array(F.transform(found, lambda pair: pair.at))).drop("ordered")
    # A condition on the partition id isn't deterministic to the optimizer, so a later filter
    # stays above. Moved below, it would work out the arrays again for each of their elements.
    n_repeat_words = F.when(F.spark_partition_id() >= 0, _repeat_words(F.col("starts")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_capitals"]
    return repeated.select(
        "kept.*",
        *(F.col(c).cast("long").alias(c) for c in counts),
        F.coalesce(n_repeat_words, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def rule_ledger(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``measure`` with ``failures``: bit k is set where the k-th of ``RULES`` fails the text."""
    bits = [F.when(F.expr(failed), F.lit(1 << k)).otherwise(0) for k, failed in enumerate(RULES.values())]
    return measure(docs, text, keep).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def ablate(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    The documents are first counted by their failure bits; of those patterns there are at
    most two to the number of rules.
    """
    patterns = ledger.groupBy("failures").count()
    mask = F.lit(mask_of(*policy.rules))
    rows = []
    for rule in policy.rules:
        bit = F.lit(mask_of(rule))
        fails = F.sum(F.when(F.col("failures").bitwiseAND(bit) != 0, F.col("count")).otherwise(0))
        alone = F.sum(F.when(F.col("failures").bitwiseAND(mask) == bit, F.col("count")).otherwise(0))
        rows.append(F.struct(F.lit(rule).alias("rule"), F.coalesce(fails, F.lit(0)).alias("failed"), F.coalesce(alone, F.lit(0)).alias("failed_alone")))
    return patterns.agg(F.array(*rows).alias("rows")).select(F.inline("rows")).withColumn("policy", F.lit(policy.version))


def judge_quality(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Measurements, ``failures``, ``base_failed`` and the policy's verdict ``kept`` of every document."""
    return rule_ledger(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~Policy("base", BASE_RULES).keeps()).alias("base_failed"),
        (policy.keeps() & Policy("base", BASE_RULES).keeps()).alias("kept"),
        "failures",
    )
