"""SentencePiece encoding that keeps the place of every piece in the original bytes.

The model's compiled character map is walked byte by byte for the longest prefix it
rewrites; each byte of the normalised text remembers the source byte it came from. The
library then splits the normalised text into pieces, and a piece's end is projected
back through that record. Pieces tile the text: each begins where the one before ends.

No piece continues over a space, so the library is given a few words at a time, and a very
long text takes no more memory than its pieces. A null text counts as empty and has no pieces.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"
# Some words with the spaces before them; short parts are split fastest.
PART = re.compile(r"(?s) *(?:.{0,200}[^ ])?[^ ]*")
ROWS_AT_ONCE = 500


class CharacterMap:
    """The compiled map of a model: a double-array trie of source bytes, then the replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4 if size else 0).tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest rewritten prefix of ``source[at:]`` and its replacement."""
        if not self.units:
            return None
        found = None
        node = self._child_base(self.units[0])
        for end in range(at, len(source)):
            node ^= source[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != source[end]:
                break
            unit = self.units[node]
            node ^= self._child_base(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])]

    @staticmethod
    def _child_base(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class PieceEncoder:
    """Encodes texts as the library does with the same model, and says where pieces end."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.characters = CharacterMap(rules.precompiled_charsmap)
        self.dummy_prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.original = SentencePieceProcessor(model_proto=model)
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces = "identity", False, False
        self.pieces = SentencePieceProcessor(model_proto=proto.SerializeToString())
        inside = any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in proto.pieces)
        self.cut = (lambda text: [text]) if inside else PART.findall
        #: Bytes of normalised text that each piece takes up; 0: unknown.
        self.sizes = np.array(
            [
                {p.BYTE: 1, p.UNKNOWN: 0}.get(p.type, len(p.piece.replace(SPACE_MARK, " ").encode()))
                for p in proto.pieces
            ]
        )

    def normalize(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and the source byte where each of its bytes begins.

        None for the latter: they are the source's own bytes after one added space.
        """
        if not text:
            return "", np.zeros(1, dtype=np.int64)
        if not self.characters.units and not self.squeeze and self.dummy_prefix and SPACE_MARK not in text:
            return " " + text, None
        source, mark = text.encode("utf-8", "replace"), SPACE_MARK.encode()
        out, origin, at = bytearray(), [], 0
        while at < len(source):
            length, new = self.characters.longest(source, at) or (0, b"")
            if not length:
                length = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                new = source[at : at + length]
            new = new.replace(mark, b" ")
            if self.squeeze and (not out or out.endswith(b" ")):
                new = new.lstrip(b" ")
            out += new
            origin += [at] * len(new) if length != len(new) else range(at, at + length)
            at += length
        if self.squeeze:
            kept = len(out.rstrip(b" "))
            del out[kept:], origin[kept:]
        if self.dummy_prefix and out:
            out[:0], origin[:0] = b" ", [0]
        return out.decode("utf-8"), np.array([*origin, len(source)], dtype=np.int64)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, and the byte of the original text where each piece ends."""
        normal, origin = self.normalize(text or "")
        parts = self.cut(normal)
        ids = np.fromiter(chain.from_iterable(self.pieces.encode(parts, num_threads=1)), dtype=np.int32)
        sizes = self.sizes[ids]
        if (sizes == 0).any():  # unknown pieces are as long as what they stand for
            surfaces = [p for part in parts for p in self.pieces.encode(part, out_type=str)]
            sizes = np.array([len(p.replace(SPACE_MARK, " ").encode()) for p in surfaces])
        ends = np.cumsum(sizes, dtype=np.int64)
        return ids, (ends - 1 if origin is None else origin[ends]).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.original.decode(ids.tolist())


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    starts = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))


def pieces(model_file: str, text: str = "text") -> Column:
    """Struct column ``ids, ends, decoded`` of a text column under the model in ``model_file``."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("ids array<int>, ends array<int>, decoded string")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                found = [encoder.encode(t) for t in batch.slice(at, ROWS_AT_ONCE).to_pylist()]
                ids, ends = [f[0] for f in found], [f[1] for f in found]
                decoded = pa.array([encoder.decode(i) for i in ids], pa.string())
                yield pa.StructArray.from_arrays([_lists(ids), _lists(ends), decoded], ["ids", "ends", "decoded"])

    return encoded(F.col(text))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, ends, decoded`` of every document: piece ids, the byte where each
    piece ends in the original text, and the text decoded from the ids."""
    return docs.select("doc_id", pieces(model_file).alias("found")).select("doc_id", "found.*")
