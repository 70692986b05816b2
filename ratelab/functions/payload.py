"""Inspection of landing payloads: is a file a usable JSON list of observations?

Spark's JSON readers rewrite number text (``0.10`` becomes ``0.1``) and accept
trailing garbage, while the raw layer must keep every value exactly as written
and tell invalid files apart. So each payload is parsed once by Python's strict
JSON decoder inside an Arrow UDF, one call per file; the items it returns are
exploded, joined and aggregated by Spark. Results leave the UDF every few megabytes of
payload, so its memory goes by the largest file, not by the number of files.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelab.functions.util import as_col

# Python workers may not have this package on their path: ship this module's
# code with the UDF instead of a reference to it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Verdicts, in the order the rules are applied.
BLANK = "blank"
INVALID_JSON = "invalid_json"
NOT_A_LIST = "not_a_list"
EMPTY_LIST = "empty_list"
ITEM_NOT_OBJECT = "item_not_object"
MISSING_FIELD = "missing_field"
VALID = "valid"

DATE_KEY = "data"
VALUE_KEY = "valor"
OBSERVATION_KEYS = (DATE_KEY, VALUE_KEY)

PAYLOAD_TYPE = T.StructType(
    [
        T.StructField("verdict", T.StringType()),
        T.StructField("item_index", T.IntegerType()),
        T.StructField("extra_keys", T.ArrayType(T.StringType())),
        T.StructField("non_string_items", T.LongType()),
        T.StructField(
            "items",
            T.ArrayType(T.StructType([T.StructField("data", T.StringType()), T.StructField("valor", T.StringType())])),
        ),
    ]
)


_JUDGEMENT = [("verdict", pa.string()), ("item_index", pa.int32())]
_ARROW_JUDGEMENT = pa.struct(_JUDGEMENT)
_ARROW_PAYLOAD = pa.struct(
    [
        *_JUDGEMENT,
        ("extra_keys", pa.list_(pa.string())),
        ("non_string_items", pa.int64()),
        ("items", pa.list_(pa.struct([(DATE_KEY, pa.string()), (VALUE_KEY, pa.string())]))),
    ]
)

# Payload bytes after which results are handed on.
RESULT_BYTES = 4 << 20


class _Number(str):
    """A JSON number token, kept exactly as written."""


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def _encodable(text: str) -> str:
    """The text with U+FFFD for each half of a surrogate pair that stands alone."""
    return text if text.isascii() else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return _encodable(str(value))
    if isinstance(value, bool):
        return "true" if value else "false"
    return _encodable(json.dumps(value, separators=(",", ":"), ensure_ascii=False))


def inspect_payload(raw, with_items: bool = True) -> dict:
    """Verdict, first failing item, drift facts and item texts of one payload.

    ``items`` is set only when the payload is a JSON array of objects; each item
    gives the text of ``data`` and ``valor`` (a string's characters, a number as
    written, null when missing or JSON null). Without ``with_items`` it and the drift
    facts are left out.
    """
    out = {"verdict": None, "item_index": None, "extra_keys": None, "non_string_items": None, "items": None}
    data = bytes(raw) if raw is not None else b""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        out["verdict"] = INVALID_JSON
        return out
    if not text.strip():
        out["verdict"] = BLANK
        return out
    try:
        value = json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        out["verdict"] = INVALID_JSON
        return out
    if not isinstance(value, list):
        out["verdict"] = NOT_A_LIST
        return out
    if not value:
        out.update(verdict=EMPTY_LIST, extra_keys=[], non_string_items=0, items=[])
        return out
    for i, item in enumerate(value):
        if not isinstance(item, dict):
            out.update(verdict=ITEM_NOT_OBJECT, item_index=i)
            return out
    out["verdict"] = VALID
    for i, item in enumerate(value):
        if DATE_KEY not in item or VALUE_KEY not in item:
            out.update(verdict=MISSING_FIELD, item_index=i)
            break
    if not with_items:
        return out
    keys = set()
    non_string = 0
    items = []
    for item in value:
        keys.update(item)
        date, number = item.get(DATE_KEY), item.get(VALUE_KEY)
        if not (_is_string_or_null(date) and _is_string_or_null(number)):
            non_string += 1
        items.append({DATE_KEY: _as_text(date), VALUE_KEY: _as_text(number)})
    extra = {_encodable(k) for k in keys.difference(OBSERVATION_KEYS)}
    out.update(extra_keys=sorted(extra), non_string_items=non_string, items=items)
    return out


def _is_string_or_null(v) -> bool:
    return v is None or isinstance(v, str) and not isinstance(v, _Number)


def _inspected(batches: Iterator[pa.Array], with_items: bool, result_type: pa.DataType) -> Iterator[pa.Array]:
    """Results of ``inspect_payload`` in input order, in arrays of about ``RESULT_BYTES`` of payload."""
    for contents in batches:
        found, size = [], 0
        for content in contents:
            raw = content.as_py()
            found.append(inspect_payload(raw, with_items))
            size += len(raw or b"")
            if size >= RESULT_BYTES:
                yield pa.array(found, type=result_type)
                found, size = [], 0
        if found:
            yield pa.array(found, type=result_type)


@F.arrow_udf(PAYLOAD_TYPE)
def _inspect_payloads(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _inspected(batches, True, _ARROW_PAYLOAD)


@F.arrow_udf(T.StructType(PAYLOAD_TYPE.fields[:2]))
def _judge_payloads(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _inspected(batches, False, _ARROW_JUDGEMENT)


# A deterministic function would be called once more for each filter on its result.
_inspect_payloads = _inspect_payloads.asNondeterministic()
_judge_payloads = _judge_payloads.asNondeterministic()


def judge(content) -> Column:
    """Struct column ``verdict, item_index``: ``inspect`` without the items, for audits."""
    return _judge_payloads(as_col(content))


def inspect(content) -> Column:
    """Struct column ``verdict, item_index, extra_keys, non_string_items, items`` of a payload."""
    return _inspect_payloads(as_col(content))
