"""Token counts equal to the ``tokenizers`` library's, from a transducer compiled from the vocabulary.

For tokenizers that drop white space, words are counted one by one. They are divided into
runs of letters, digits and runs of signs, as the tokenizer's own pattern does it. Each
part runs through the transducer, and the numbers of short parts are kept. Where a word has
letters beyond Latin-1 or control characters, the library's normalizer and pattern divide it.

A text is read in chunks of fixed size, which may cut words. A chunk's effect is a small
map: the end of the word that was open, the tokens emitted inside, the word it leaves
open. Maps compose associatively, so those of a long text are combined pairwise.

A null text counts as empty: no bytes, no tokens. An empty table gives no rows, a repeated
document one row each time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelab.llm.transducer import TokenTransducer

CHUNK_CHARS = 1 << 16
PARTS_KEPT = 500_000
LONGEST_KEPT = 100
TOKEN_LIMIT = 2048
# White space to every tokenizer; str.split() would also cut at the separators U+001C to U+001F.
WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+")
SPACE = re.compile(r"[ \t\n\r\x0b\x0c]")
# Characters whose lower case and Unicode normal form need no context, and their letters in lower case.
PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
LETTERS = "a-zß-öø-ÿ"


@dataclass(frozen=True)
class ChunkMap:
    """``head`` ends the open word, ``tokens`` are emitted by the words inside, ``tail``
    stays open. Without white space in the chunk ``tokens`` is None, and ``head`` goes on
    with the open word without ending it."""

    head: str
    tokens: int | None = None
    tail: str = ""


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each character of one or two bytes.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in shown}
    letters |= {b: chr(0x100 + k) for k, b in enumerate(b for b in range(0x100) if b not in letters)}
    return {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0x100)}


class TokenCounter:
    """Counts tokens as ``tokenizers`` does for a JSON definition, without added tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if len(self.tokenizer.encode("a \n a", add_special_tokens=False)) != 2:
            raise ValueError("this tokenizer makes tokens of white space")
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.cut_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.transducer = TokenTransducer(parts["model"])
        steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        kinds = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        self.divide = None
        if kinds == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"]:
            pattern = steps[0]["pattern"]["Regex"].replace(r"\p{L}", LETTERS).replace(r"\p{N}", "0-9")
            self.divide = re.compile(pattern).findall
        self.letters = byte_letters()
        self.emitted: dict[str, int] = {}

    def _emitted_by(self, parts: list[str]) -> int:
        """Tokens of all parts; the transducer counts the new ones."""
        counts = list(map(self.emitted.get, parts))
        for k, part in enumerate(parts):
            if counts[k] is None:
                counts[k] = self.transducer.count(part.translate(self.letters))
                if len(part) <= LONGEST_KEPT:
                    self.emitted[part] = counts[k]
        if len(self.emitted) > PARTS_KEPT:
            self.emitted.clear()
        return sum(counts)

    def _divided(self, text: str) -> list[str]:
        """The parts of any text without special tokens, in the vocabulary's letters, by the library."""
        text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        if not self.tokenizer.pre_tokenizer:
            return [text]
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def emit(self, words: str) -> int:
        """Tokens of a text that begins and ends between words."""
        if self.divide and PLAIN.fullmatch(words) and not self.cut_special.search(words):
            return self._emitted_by(self.divide(words.lower()))
        found = WORD.findall(words)
        if len(found) > 1:
            return sum(map(self.emit, found))
        texts = [text for word in found for text in self.cut_special.split(word)]
        return max(0, len(texts) - 1) + sum(self.transducer.count(part) for text in texts if text for part in self._divided(text))

    def read(self, chunk: str) -> ChunkMap:
        first = SPACE.search(chunk)
        if first is None:
            return ChunkMap(chunk)
        last = max(map(chunk.rfind, " \t\n\r\x0b\x0c"))
        return ChunkMap(chunk[: first.start()], self.emit(chunk[first.start() : last]), chunk[last + 1 :])

    def then(self, one: ChunkMap, two: ChunkMap) -> ChunkMap:
        """The map of reading one chunk and then the next."""
        if one.tokens is None:
            return ChunkMap(one.head + two.head, two.tokens, two.tail)
        if two.tokens is None:
            return ChunkMap(one.head, one.tokens, one.tail + two.head)
        return ChunkMap(one.head, one.tokens + self.emit(one.tail + two.head) + two.tokens, two.tail)

    def count(self, text: str | None) -> int:
        text = text or ""
        if len(text) <= CHUNK_CHARS:
            return self.emit(text)
        maps = [self.read(text[k : k + CHUNK_CHARS]) for k in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            pairs = [self.then(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[2 * len(pairs) :]
        return self.emit(maps[0].head) + (maps[0].tokens or 0) + self.emit(maps[0].tail)


def token_count(tokenizer_file: str, text: str = "text") -> Column:
    """Long column: tokens of a text column under the JSON definition in ``tokenizer_file``."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = TokenCounter(definition)
        for batch in batches:
            yield pd.Series([machine.count(text) for text in batch], dtype="int64")

    return counted(F.col(text))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(tokenizer_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
