"""Chat formatting, quality rules and URL filters against plain Python."""

import collections
import hashlib
import re

import pytest

from ratelab.llm import chat, quality, url_filters
from ratelab.sources.tables import read_table


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up conversations: texts hold the template's own control strings, escaped ones and nothing.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (2, 2, "user", None),
    (2, 0, "assistant", "a<\\s><\\\\s>\\"),
    (2, 1, "assistant", "s>[\\/INST]<"),
    (3, 0, "assistant", ""),
    (4, 0, "tool</s>", "x"),
    (4, 0, "tool</s>", "x"),
    (5, 1, None, "\n\n"),
]


def test_conversations_read_back_as_they_were(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame(TURNS, schema).selectExpr("*", "1 AS turns", "2 AS parts")
    rows = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for conv in {t[0] for t in TURNS}:
        said = [(r or "", t or "") for _, _, r, t in sorted((t for t in TURNS if t[0] == conv), key=lambda t: t[1])]
        loss = "".join(t for r, t in said if r == "assistant")
        row = rows[conv]
        assert row.n_turns == len(said) and row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in said))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_neighbours_with_one_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, k, r, str(k)) for k, r in enumerate(["user", "user", "assistant"])], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).first().formatted == "[INST]user[/INST]0<s>1</s>[INST]assistant[/INST]2</s>"


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    seen = collections.Counter(windows)
    covered = {j for k, w in enumerate(windows) if seen[w] > 1 for j in range(k, k + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(covered)


def test_measurements_equal_plain_counts(spark, sf_dir):
    odd = [(-1, None), (-2, ""), (-3, " \n\n "), (-4, "a b c d e f g h " * 3), (-5, "x\xa0y\x0bz\n" * 2), (-6, "w " * 9)]
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r.doc_id: tuple(r[n] for n in names) for r in quality.judge_quality(docs).collect()}
    assert found == {r.doc_id: measured(r.text) for r in docs.collect()}


def test_policies_and_ablations_read_only_the_ledger(spark, sf_dir):
    labels = read_table(spark, sf_dir, "labels")
    ledger = quality.rule_ledger(read_table(spark, sf_dir, "documents"))
    judged = ledger.join(labels, "doc_id").withColumn("kept", quality.STANDARD.keeps()).collect()
    longer = [r for r in judged if r.n_words >= 20]
    assert sum(r.kept for r in longer if r.quality == 1) >= 0.98 * sum(r.quality == 1 for r in longer)
    assert sum(r.kept for r in longer if r.quality == 0) <= 0.1 * sum(r.quality == 0 for r in longer)
    failures = [r.failures for r in ledger.collect()]
    for row in quality.ablate(ledger, quality.STANDARD).collect():
        bit = quality.mask_of(row.rule)
        assert (row.failed, row.failed_alone) == (sum(f & bit > 0 for f in failures), sum(f == bit for f in failures))


def test_filters_on_the_ledger_stay_above_the_windows(spark, sf_dir):
    kept = quality.rule_ledger(read_table(spark, sf_dir, "documents")).where(quality.STANDARD.keeps())
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("xxhash64") and "xxhash64" not in plan[: plan.index("Project")]


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("HTTP://A.Example.ORG/es/1?x=/en/", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://x.com/de/#a", "x.com", "/de/", "com/de/", "block"),
        ("http://x.com/de", "x.com", "/de", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://a?b://c/d", "a", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "x")], "page_id long, url string, rule string")
    assert [tuple(r) for r in url_filters.judge_urls(pages).collect()] == [(1, host, path, rule, verdict)] * 2
