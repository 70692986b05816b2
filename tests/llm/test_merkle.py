"""Merkle manifests against a tree built in plain Python."""

import hashlib

from ratelab.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars long, text string, present string, digest string, rank int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(leaves):
    """Root of a list of digests, and each leaf's neighbours: (before, after) from the leaf upwards."""
    paths, groups, level = [[] for _ in leaves], [[k] for k in range(len(leaves))], list(leaves)
    while len(level) > 1:
        runs = [range(k, min(k + 16, len(level))) for k in range(0, len(level), 16)]
        for run in runs:
            for k in run:
                for leaf in groups[k]:
                    paths[leaf].append(("".join(level[run.start : k]), "".join(level[k + 1 : run.stop])))
        groups = [[leaf for k in run for leaf in groups[k]] for run in runs]
        level = [sha(*(level[k] for k in run)) for run in runs]
    return level[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = [r for r in rows if r[1] == source]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[4])))
        trees[source] = own, *tree_of([leaf_of(r, r[4]) for r in own])
    root, tops = tree_of([trees[s][1] for s in sources])
    found = []
    for source, top in zip(sources, tops):
        own, subroot, paths = trees[source]
        for row, path in zip(own, paths):
            sides, folded = path + top, leaf_of(row, row[5])
            for before, after in sides:
                folded = sha(before, folded, after)
            proof = sha(*(before + after for before, after in sides))
            found.append((row[0], leaf_of(row, row[4]), subroot, root, proof, folded, folded == root))
    return found


def proved(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    return [tuple(r) for r in merkle.prove_rows(docs, "present").collect()]


def by_text(rows):
    return sorted(rows, key=str)


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "b": 17, "é": 16, "hot": 600, "a" * 300: 1, **{f"s{k}": 2 for k in range(20)}}
    rows = []
    for source, size in sizes.items():
        for k in range(size):
            text = None if k == 1 else "" if k == 2 else f"Text {k} of ü {source}"
            now = text.lower() if text and k % 5 == 0 else text
            rows.append((len(rows) * 7 % 1000, source, "en" if k % 3 else None, k, text, now))
    rows += rows[5:8] + [(None, "b", None, None, None, "was null"), (None, "b", None, None, None, None)]
    got = proved(spark, rows)
    assert by_text(got) == by_text(expected(rows))
    assert {r[-1] for r in got} == {True, False}


def test_manifest_of_few_rows(spark):
    one = [(1, "s", "en", 4, "Text", "Text")]
    assert proved(spark, one) == expected(one) and proved(spark, one)[0][4] == sha()
    two = one + [(1, "t", "en", 4, "Text", "text")]
    assert by_text(proved(spark, two)) == by_text(expected(two))
    assert proved(spark, []) == []
