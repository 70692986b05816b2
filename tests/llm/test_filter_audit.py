"""Filter interactions against a plain run of every order of the filters."""

import re
from collections import Counter
from itertools import permutations

from ratelab.llm import filter_audit

DOCS = "doc_id long, lang string, text string, part int, failed string, quality int"
LABELS = "doc_id long, quality int, toxic int"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def failures(docs):
    found = []
    for doc_id, _, text in docs:
        text = text or ""
        words = SPACE.findall(text)
        fails = "A" if len(words) < 200 else ""
        fails += "B" if 100 * len(set(words)) < 50 * len(words) else ""
        fails += "C" if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else ""
        fails += "D" if re.search(r"[#$%&*|]", text) else ""
        smaller = [d for d, _, t in docs if doc_id is not None and d is not None and d < doc_id and (t or "") == text]
        found.append(fails + ("E" if smaller else ""))
    return found


def expected(docs, labels):
    fails, rows = failures(docs), {}
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    for part in {lang or "" for _, lang, _ in docs}:
        own = [(d, f) for (d, lang, _), f in zip(docs, fails) if (lang or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                shapley[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(name in f for _, f in own) - len(gone),
                    sum(f == name for _, f in own),
                    sum(d in good for d in gone),
                    sum(d in toxic for d in gone),
                ]
        for (p, order, step), counts in rows.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return rows


def audited(spark, docs, labels):
    table = spark.createDataFrame([(*d, 7, "x", 1) for d in docs], DOCS)
    judged = filter_audit.standard_failures(table)
    rows = filter_audit.audit(judged, spark.createDataFrame(labels, LABELS), "ABCDE").collect()
    found = {tuple(r)[:3]: list(tuple(r)[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_audit_equals_every_order_run_in_turn(spark):
    long = " ".join(f"w{k}" for k in range(210))
    texts = [long, long, long + " #", "SHOUT " * 250, "same " * 300, None, "", "a\x1cb\u00a0c d", long.upper(), "| " + long,
             " ".join(f"w{k}" for k in range(200)), "A" * 3 + "b" * 97, "é " * 199 + "\n" + long, "x y " * 100]
    docs = [(k, ["en", None, "", "de"][k % 4], text) for k, text in enumerate(texts * 3)]
    docs += [(3, "en", "repeated id"), (3, "en", "repeated id"), (None, "fr", long), (None, "fr", long)]
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(30)] + [(4, 1, None), (None, 1, 1), (5, None, None)]
    assert audited(spark, docs, labels) == expected(docs, labels)


def test_audit_of_clean_and_of_no_documents(spark):
    clean = [(1, "en", " ".join(f"w{k}" for k in range(210)))]
    found = audited(spark, clean, [])
    assert len(found) == 600 and {tuple(v) for v in found.values()} == {(1, 0, 0, 0, 0, 0, 0)}
    assert audited(spark, [], []) == {}
