"""Token counts and pieces equal those of the tokenizer libraries, on odd texts too."""

import os
import random

import pytest

from ratelab.llm import sentencepieces, token_counts
from ratelab.llm.queries import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path

PARTS = [*" \n\t\r\x0b\x1c\x85\xa0　aAbéÉ̊İΣσßſ's▁0٣½你😀‍\ufeff\x00ﬁ①한", "<|endoftext|>", "'ll", "  ", "</s>", "the "]


def odd_texts(count, longest=14, seed=5):
    chance = random.Random(seed)
    return ["".join(chance.choice(PARTS) for _ in range(chance.randrange(longest))) for _ in range(count)]


def test_counts_equal_the_library_wherever_chunks_cut(monkeypatch):
    machine = token_counts.TokenCounter(open(tokenizer_path(WORD_TOKENIZER), encoding="utf-8").read())
    for size in (3, 7, 1 << 16):
        monkeypatch.setattr(token_counts, "CHUNK_CHARS", size)
        for text in odd_texts(1500, seed=size):
            assert machine.count(text) == len(machine.tokenizer.encode(text, add_special_tokens=False)), text


def test_transducer_equals_the_model_on_any_letters():
    machine = token_counts.TokenCounter(open(tokenizer_path(WORD_TOKENIZER), encoding="utf-8").read())
    chance, model = random.Random(8), machine.tokenizer.model
    pieces = [t.removesuffix("</w>") for t in chance.sample(sorted(model_tokens(machine)), 3000)]
    parts = ["".join(chance.choices(pieces, k=chance.randrange(1, 4))) for _ in range(5000)]
    parts += ["".join(chance.choices("aehinorst'!é", k=chance.randrange(1, 30))) for _ in range(5000)]
    for part in (p.translate(machine.letters) if "é" in p else p for p in parts):
        assert machine.transducer.count(part) == len(model.tokenize(part)), part
    machine.transducer.STATES_KEPT = 50
    assert all(machine.transducer.count(p) == len(model.tokenize(p)) for p in pieces[:200])


def model_tokens(machine):
    return {token for token in machine.transducer.tokens if token}


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8").read())


def test_counts_of_a_table(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None), (3, ""), (3, ""), (4, "a " * 3000)], "doc_id long, text string")
    rows = token_counts.count_tokens(docs, tokenizer_path(WORD_TOKENIZER)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, 7, 2, False), (2, 0, 0, False), (3, 0, 0, False), (3, 0, 0, False), (4, 6000, 3000, True)]


def test_pieces_equal_the_library_and_tile_the_text():
    encoder = sentencepieces.PieceEncoder(open(tokenizer_path(PIECE_MODEL), "rb").read())
    for text in [*odd_texts(3000), "word " * 2000, " " * 700 + "x" + " " * 300]:
        ids, ends = encoder.encode(text)
        assert ids.tolist() == encoder.original.encode(text), text
        assert (ends[1:] >= ends[:-1]).all() and (not text or ends[-1] == len(text.encode()))


def test_pieces_keep_their_source_bytes():
    encoder = sentencepieces.PieceEncoder(open(tokenizer_path(PIECE_MODEL), "rb").read())
    source = "Größe 10 km".encode()
    ids, ends = encoder.encode(source.decode())
    spans = [source[a:b].decode() for a, b in zip([0, *ends], ends)]
    pieces = [encoder.pieces.id_to_piece(int(i)).replace("▁", " ") for i in ids]
    assert spans == [pieces[0].lstrip(), *pieces[1:]]


def test_compiled_character_map_rewrites_the_longest_prefix():
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

    rules = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True)
    model = sentencepiece_model_pb2.ModelProto.FromString(open(tokenizer_path(PIECE_MODEL), "rb").read())
    spec = sentencepiece_model_pb2.ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec
    spec.escape_whitespaces = True
    model.normalizer_spec.CopyFrom(spec)
    raw = model.SerializeToString()
    encoder, library = sentencepieces.PieceEncoder(raw), SentencePieceProcessor(model_proto=raw)
    for text in odd_texts(1500, seed=9):
        text = text.replace("\x00", "")
        assert encoder.encode(text)[0].tolist() == library.encode(text), text
    ids, ends = encoder.encode("①  km")
    assert ends[-1] == len("①  km".encode()) and encoder.decode(ids) == "1 km"


def test_encoding_a_table_with_nulls(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None), (3, "")], "doc_id long, text string").selectExpr("*", "1 AS ids")
    rows = sentencepieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.decoded, bool(r.ids)) for r in rows] == [(1, "one two", True), (2, "", False), (3, "", False)]
