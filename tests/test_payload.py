"""Payload verdicts and item texts, checked on small payloads written here."""

import pyarrow as pa

from ratelab.functions import payload
from ratelab.functions.payload import inspect_payload


def verdict(text):
    out = inspect_payload(text.encode("utf-8") if isinstance(text, str) else text)
    return out["verdict"], out["item_index"]


def test_verdicts_in_rule_order():
    assert verdict("") == ("blank", None)
    assert verdict("  \n\t ") == ("blank", None)
    assert verdict('[{"data"') == ("invalid_json", None)
    assert verdict('[{"data":"01/01/2020","valor":"1"}] trailing') == ("invalid_json", None)
    assert verdict(b"\xef\xbb\xbf[]") == ("invalid_json", None)
    assert verdict(b"[\xff]") == ("invalid_json", None)
    assert verdict('[{"data":"a","valor":NaN}]') == ("invalid_json", None)
    assert verdict('{"data":"01/01/2020","valor":"1"}') == ("not_a_list", None)
    assert verdict("[]") == ("empty_list", None)
    assert verdict("[3]") == ("item_not_object", 0)
    assert verdict('[{"data":"a","valor":"1"},{"valor":"2"},4]') == ("item_not_object", 2)
    assert verdict('[{"data":"a","valor":"1"},{"data":"b"}]') == ("missing_field", 1)
    assert verdict('[{"Data":"a","valor":"1"}]') == ("missing_field", 0)
    assert verdict('[{"data":"01/01/2020","valor":null}]') == ("valid", None)
    assert verdict('[{"data":"01/01/2020","valor":0.10,"fonte":"x"}]') == ("valid", None)


def test_items_keep_text_as_written():
    out = inspect_payload(b'[{"data":"01/02/2020 ","valor":0.10},{"data":"x","valor":4.5509e-02},{"data":"y"}]')
    assert out["items"] == [
        {"data": "01/02/2020 ", "valor": "0.10"},
        {"data": "x", "valor": "4.5509e-02"},
        {"data": "y", "valor": None},
    ]


def test_drift_facts():
    out = inspect_payload(b'[{"data":"a","valor":1,"z":1},{"data":"b","valor":"2","fonte":"r"},{"data":null,"valor":"3"}]')
    assert out["extra_keys"] == ["fonte", "z"]
    assert out["non_string_items"] == 1


def test_non_arrays_have_no_items():
    for text in ["", "[3]", "{}", "[{"]:
        assert inspect_payload(text.encode())["items"] is None


def test_results_leave_every_few_megabytes_of_payload():
    # Made-up files of more than half the bytes after which results are handed on.
    content = b'[{"data":"a","valor":"1"}' + b" " * (payload.RESULT_BYTES * 2 // 3) + b"]"
    parts = list(payload._inspected(iter([pa.array([content, None, content, content])]), True, payload._ARROW_PAYLOAD))
    assert [len(part) for part in parts] == [3, 1]
    found = [row for part in parts for row in part.to_pylist()]
    assert [row["verdict"] for row in found] == ["valid", "blank", "valid", "valid"]
    assert found[3]["items"] == [{"data": "a", "valor": "1"}]
