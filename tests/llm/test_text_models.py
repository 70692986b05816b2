"""Language identification and toxicity: accuracy on held-out documents, and odd texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelab.llm import language_id, samples, toxicity
from ratelab.llm.queries import document_languages, toxicity_scores
from ratelab.sources.tables import read_table

DOCS = "doc_id long, text string, lang string"


def test_languages_of_held_out_documents(spark, sf_dir):
    found = document_languages(spark, sf_dir)
    known = read_table(spark, sf_dir, "documents").where("lang IS NOT NULL").select("doc_id", "lang")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    assert found.count() == read_table(spark, sf_dir, "documents").count()


def test_language_of_odd_texts(spark):
    texts = ["the cat and the dog", None, "", "123 !?", "x" * 100, "der Hund und die Katze " * 60_000]
    docs = spark.createDataFrame([(k, t, "en" if k != 5 else "de") for k, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in language_id.identify_languages(docs.unionByName(docs)).collect()}
    assert [rows[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and rows[1].score == 0
    assert all(0 <= r.score <= 1 for r in rows.values()) and len(rows) == len(texts)


def test_only_letters_make_a_language():
    assert not any(map(language_id.has_letter, ["½ ² ①", "٣ _ 7", "", None]))
    assert all(map(language_id.has_letter, ["½ ² ① é", "語", "12a"]))


def test_without_labels_nothing_is_determined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], DOCS)
    assert language_id.identify_languages(docs).first().lang_pred == "und"
    assert language_id.identify_languages(docs.limit(0)).count() == 0


def test_cutting_a_long_text_keeps_its_sums(monkeypatch):
    table = np.random.default_rng(1).normal(size=(256, 2))
    text = "words of several lengths " * 50
    whole = language_id.ngrams.sum_rows([text, "b"], table, (1, 2, 3))
    monkeypatch.setattr(language_id.ngrams, "BLOCK_CHARS", 40)
    cut = language_id.ngrams.sum_rows([text, "b"], table, (1, 2, 3))
    np.testing.assert_allclose(whole[0], cut[0])
    assert whole[1].tolist() == cut[1].tolist()


def test_toxicity_ranks_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = toxicity_scores(spark, tables).where("held_out").join(read_table(spark, tables, "labels"), "doc_id").collect()
    toxic, clean = [[r.score for r in rows if r.toxic == side] for side in (1, 0)]
    assert np.mean([np.mean(np.array(clean) < score) for score in toxic]) > 0.85
    assert np.mean(np.array(clean) >= toxicity.TOXIC_FROM) < 0.05


def test_unseen_misspelling_scores_like_the_word():
    # Made-up documents: "blorfing" stands for an insult.
    chance = np.random.default_rng(0)
    plain = ["river", "stone", "bread", "window", "garden", "letter", "summer", "table", "music", "paper"] + [
        a + b for a in ("mar", "tel", "con", "pil", "sud") for b in ("ino", "eta", "ura", "one", "ack")
    ]
    texts, labels = [], []
    for k in range(400):
        words = list(chance.choice(plain, 20))
        if k % 5 == 0:
            words[3] = "blorfing"
        texts.append(" ".join(words))
        labels.append(int(k % 5 == 0))
    model = toxicity.train(texts, labels, 0.2)
    clean = " ".join(plain[:12])
    scores = toxicity.score_texts(model, [clean, clean + " blorfing", clean + " blorfiing", "", None])
    assert scores[0] < 0.3 < scores[2] <= scores[1] + 1e-6
    assert (scores[3:] < 0.5).all()


def test_one_kind_of_label_gives_its_share(spark):
    docs = spark.createDataFrame([(k, "some text", "en") for k in range(9)], DOCS)
    labels = spark.createDataFrame([(k, 0) for k in range(9)], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.score_toxicity(docs, labels).collect()} == {0}
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == 9


def test_held_out_is_a_quarter_and_never_null(spark):
    ids = spark.range(4000).select(F.col("id").alias("doc_id")).unionByName(spark.sql("SELECT CAST(NULL AS LONG) doc_id"))
    flags = [r[0] for r in ids.select(samples.is_held_out()).collect()]
    assert None not in flags and 0.2 < sum(flags) / 4000 < 0.3


@pytest.mark.parametrize("per_label", [1, 3])
def test_samples_are_bounded_by_label(spark, per_label):
    docs = spark.createDataFrame([(k, f"text {k}", "en") for k in range(60)], DOCS)
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    rows = samples.labelled_texts(docs, labels, per_label)
    assert sorted(r.label for r in rows) == [0] * per_label + [1] * per_label


def test_samples_are_bounded_by_bytes_and_labels(spark):
    docs = spark.createDataFrame([(k, "x" * (1000 if k % 7 == 0 else 10), "en") for k in range(60)] * 2, DOCS)
    labels = docs.selectExpr("doc_id", "doc_id % 3 AS label").unionByName(docs.selectExpr("doc_id", "9 AS label"))
    rows = samples.labelled_texts(docs, labels.where("label < 2 OR doc_id = 5"), 50, sample_bytes=100, most_labels=2)
    assert {r.label for r in rows} == {0, 1} and sum(len(r.text) for r in rows) == 100
    assert len({r.doc_id for r in rows}) == len(rows)
