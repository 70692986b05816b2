"""Sharding, near-duplicates, decontamination and the pipeline on small and odd tables."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratelab.llm import bktree, components, decontamination, sharding, simhash
from ratelab.sources.tables import read_table

DOCS = "doc_id long, text string"


def test_best_fit_takes_the_tightest_shard():
    assert sharding.best_fit_decreasing({"a": 6, "b": 5, "c": 4, "d": 3}, 10) == {"a": 0, "c": 0, "b": 1, "d": 1}
    chance = random.Random(2)
    sizes = {k: chance.randrange(1, 60) for k in range(300)}
    placed = sharding.best_fit_decreasing(sizes, 100)
    loads = np.bincount([placed[k] for k in sizes], weights=[sizes[k] for k in sizes])
    assert loads.max() <= 100 and len(loads) <= 1.05 * sum(sizes.values()) / 100 + 1


def test_shards_are_even_gapless_and_keep_groups(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    rows = sharding.assign_shards(docs, shards=7).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert len(rows) == docs.count() and len(loads) == 7 and loads.max() < 1.02 * loads.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])
    assert (rows.groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()


def test_a_group_larger_than_a_shard_is_divided(spark):
    docs = spark.createDataFrame([(k, "copied text" if k % 2 else f"own {k:07d}") for k in range(2000)] + [(5, None)], DOCS)
    rows = sharding.assign_shards(docs, shards=8).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert loads.max() < 1.05 * loads.mean() and rows.loc[rows["size"] == 16, "text_crc32"].tolist() == [0]
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_tree_groups_equal_all_pairs():
    chance = np.random.default_rng(4)
    centres = chance.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << chance.integers(0, 20, (30, 40), dtype=np.uint64)
    prints = np.unique(np.concatenate([centres, (centres[:, None] ^ flips ^ np.roll(flips, 1, axis=1)).ravel()]))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    least = prints.copy()
    while (new := np.where(near, least, np.uint64((1 << 64) - 1)).min(axis=1)).tolist() != least.tolist():
        least = new
    assert bktree.group_within(prints, 2).tolist() == least.tolist()


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    found = {r.a: r.b for r in components.least_members(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 61)}, **{k: 100 for k in range(101, 130)}, 301: 300}


def plain_print(text):
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    codes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(c >> bit & 1 for c in codes) > len(codes))


def test_fingerprints_equal_their_definition(monkeypatch):
    texts = ["", " ", "One", "one TWO", "a b c", "Ä b c d e", "x y z " * 40, "many different words stand in this text now"]
    assert [simhash.fingerprint(t) % (1 << 64) for t in texts] == [plain_print(t) for t in texts]
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 5)
    assert [simhash.fingerprint(t) % (1 << 64) for t in texts] == [plain_print(t) for t in texts]


def test_near_duplicates_equal_all_pairs(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text").union(spark.createDataFrame([(-1, None), (-2, ""), (7, None)], DOCS))
    rows = simhash.near_duplicates(docs).toPandas()
    prints = np.array([int(f, 16) for f in rows["fingerprint"]], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    least = rows["doc_id"].to_numpy()
    while (new := np.where(near, least, 1 << 60).min(axis=1)).tolist() != least.tolist():
        least = new
    assert rows["component_id"].tolist() == least.tolist()
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_shards_are_divided_and_keep_every_link(spark, monkeypatch):
    chance = np.random.default_rng(6)
    centre, bits = chance.integers(0, 1 << 63), 1 << chance.integers(0, 63, (400, 3))
    low = 1 << chance.integers(0, 32, (1500, 5))
    codes = np.unique(centre ^ np.concatenate([np.bitwise_xor.reduce(bits, axis=1), np.bitwise_xor.reduce(low, axis=1)]))
    monkeypatch.setattr(simhash, "SHARD_PRINTS", 100)
    shards = simhash._shards(spark.createDataFrame([(int(c),) for c in codes], "code long")).toPandas()
    members = [set(m) for _, m in shards.groupby(["pair", "bits"])["code"]]
    assert max(map(len, members)) < 500 < len(codes)
    together = {(a, b) for m in members for a in m for b in m if a < b and (a ^ b).bit_count() <= 2}
    near = np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= 2, 1))
    assert together == {(int(codes[a]), int(codes[b])) for a, b in near} and len(near) > 100


ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
WORDS = ITEM.split()


@pytest.mark.parametrize(
    "text, leaked",
    [
        (f"Before it. {ITEM.upper()}! After.", True),
        (" ".join(WORDS[10:] + ["then"] + WORDS[:10]), True),
        (" ".join(WORDS[10:] * 3), False),
        (" ".join(WORDS[:12]), False),
        (" ".join(WORDS[::-1]), False),
        (" ".join(w + " and" for w in WORDS), False),
        ("filler " * 5000 + ITEM + " filler" * 5000, True),
        ("", False),
        (None, False),
    ],
)
def test_leaks(text, leaked):
    items = decontamination.Benchmark([(1, ITEM), (2, ITEM), (3, "too short"), (4, None), (5, "other words that are not in any text here")])
    assert [i for i, _ in items.leaks(text)] == ([1, 2] if leaked else [])


def test_items_of_short_sentences_leak_in_any_order():
    sentences = [WORDS[:7], WORDS[7:11], WORDS[11:14], WORDS[14:]]
    items = decontamination.Benchmark([(1, ITEM)])
    for order in itertools.permutations(sentences):
        assert items.leaks(" so ".join(map(" ".join, order))) == [(1, 1.0)]


def test_tiles_never_overlap():
    chance = np.random.default_rng(3)
    for _ in range(60):
        item, text = chance.integers(0, 3, 30), chance.integers(0, 3, 80)
        covered = decontamination.tile(item, text, 4)
        first = max((n for n in range(1, 31) for a in range(31 - n) for b in range(81 - n) if (item[a : a + n] == text[b : b + n]).all()), default=0)
        assert covered.sum() >= first if first >= 4 else not covered.any()


def test_tiles_equal_a_plain_search():
    def longest_first(item, text, least):
        covered, used = [False] * len(item), [False] * len(text)
        for size in range(min(len(item), len(text)), least - 1, -1):
            for a in range(len(item) - size + 1):
                for b in range(len(text) - size + 1):
                    free = not any(covered[a : a + size]) and not any(used[b : b + size])
                    if free and item[a : a + size] == text[b : b + size]:
                        covered[a : a + size] = used[b : b + size] = [True] * size
        return covered

    chance = np.random.default_rng(5)
    for _ in range(60):
        text = chance.permutation(40)  # each word once, so that no tile has a choice
        item = np.concatenate([text[k : k + 6] for k in chance.permutation(range(0, 36, 6))])
        item[chance.integers(0, len(item), 3)] = 99
        assert decontamination.tile(item, text).tolist() == longest_first(item.tolist(), text.tolist(), 3)


def test_hashes_of_any_length_tell_runs_apart():
    codes = np.random.default_rng(1).integers(0, 2, 300)
    hashes = decontamination.RollingHash(codes)
    for size in (1, 2, 3, 7, 8, 100, 300):
        runs = [tuple(codes[k : k + size]) for k in range(len(codes) - size + 1)]
        assert len(set(hashes.windows(size).tolist())) == len(set(runs)) and len(hashes.windows(size)) == len(runs)
    assert not len(hashes.windows(301))


def test_a_pattern_that_misleads_binary_hashes_ends():
    # Two words in the order of the Thue-Morse sequence, and the same with the words exchanged.
    bits = [k.bit_count() % 2 for k in range(2048)]
    item, text = (" ".join("ab"[bit ^ other] for bit in bits) for other in (0, 1))
    assert decontamination.Benchmark([(1, item)]).leaks(f"{text} c {item}") == [(1, 1.0)]
    assert decontamination.tile(np.array(bits), 1 - np.array(bits)).mean() > 0.8


def test_a_large_benchmark_is_joined_and_gives_the_same_leaks(spark):
    moved = " ".join(WORDS[10:] + WORDS[:10])
    rows = [(1, ITEM), (2, "clean"), (3, None), (1, ITEM), (4, moved), (5, "Too short!"), (6, "it is too short"), (7, "")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "0 AS item_id", "'x' AS leaks")
    items = [(1, ITEM), (1, ITEM), (2, " ".join(reversed(WORDS))), (3, "too short"), (4, None), (5, "")]
    items = spark.createDataFrame(items, "item_id long, text string")
    for size in (8_000_000, 60):
        found = decontamination.find_leaks(docs, items, size)
        assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1.0), (1, 1, 1.0), (4, 1, 1.0), (5, 3, 1.0)]
        assert decontamination.find_leaks(docs.limit(0), items, size).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_pipeline_stages_take_effect(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    repeated = docs.orderBy("doc_id").limit(3)
    odd = spark.createDataFrame([(None, None, None, None, None), (-5, "12 34", "en", "x", 5)], docs.schema)
    rows, counts = docs.unionByName(repeated).unionByName(odd), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, sf_dir)
        assert kept.columns == docs.columns
        rows = corpus_pipeline.stored(kept, "stage")
        counts.append(rows.count())
    english = docs.where("lang = 'en'").count()
    assert docs.count() > counts[0] > 0.95 * english and counts[0] > counts[1] > counts[2] > counts[3] > 0.6 * english
    assert rows.select("doc_id").distinct().count() == counts[3]
    last = corpus_pipeline.STAGES[-1][1](spark, rows, sf_dir)
    assert last.where("size(ids) > 0").count() == counts[3]


def test_one_row_of_each_group_stays_whatever_its_id(spark, sf_dir):
    texts = [ITEM, "other words that are not in any text here", "a third text that is like none of them"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2])]
    kept = corpus_pipeline.one_of_near_duplicates(spark, spark.createDataFrame(rows, DOCS), sf_dir)
    assert {tuple(r) for r in kept.collect()} == {(1, texts[0]), (2, texts[1]), (None, texts[2])} and kept.count() == 3


def test_documents_without_languages_stay(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").limit(20).withColumn("lang", F.lit(None).cast("string"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 34"), (None, "words")], DOCS)
    kept = corpus_pipeline.wanted_language(spark, docs.unionByName(odd, allowMissingColumns=True), sf_dir)
    assert kept.columns == docs.columns and kept.where("doc_id >= 0").count() == 20
    assert [r.text for r in kept.where("doc_id IS NULL OR doc_id < 0").collect()] == ["words"]


def test_the_predicted_language_decides(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    same = {"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.lit(1).cast("long")}
    odd = spark.createDataFrame([(-1, "The dog and the cat went for water with them"), (-2, "Der Hund und die Katze gingen mit ihnen zum Wasser")], DOCS)
    rows = docs.unionByName(odd.withColumns(same))
    assert [r.doc_id for r in corpus_pipeline.wanted_language(spark, rows, sf_dir).where("doc_id < 0").collect()] == [-1]
    both = corpus_pipeline.wanted_language(spark, rows, sf_dir, ("en", "de"))
    assert both.where("doc_id < 0").count() == 2


def test_pipeline_of_an_empty_table(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_dir).count() == 0
