"""The stored tree and the climbed proofs against hashing by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starmill.llm.merkle_manifest import check_rows
from starmill.llm.tables import Workspace


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grow(digests):
    """The root of the digests and each one's path of (left siblings, right siblings)."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i : i + 3] for i in range(0, len(digests), 3)]
    root, above = grow([sha(*r) for r in runs])
    return root, [[(r[:i], r[i + 1 :]), *above[n]] for n, r in enumerate(runs) for i in range(len(r))]


def by_hand(rows):
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[1] == g), key=lambda r: r[0]) for g in groups}
    trees = {g: grow([leaf(*r) for r in members[g]]) for g in groups}
    root, top = grow([trees[g][0] for g in groups])
    out = {}
    for g, crown in zip(groups, top):
        for r, path in zip(members[g], trees[g][1]):
            path = path + crown
            folded = leaf(r[0], r[1], r[2].replace("\n", "") if r[2] is not None else None)
            for left, right in path:
                folded = sha(*left, folded, *right)
            out[r[0]] = (leaf(*r), trees[g][0], root, sha(*[d for a, b in path for d in a + b]), folded, folded == root)
    return out


def proofs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS tree", "2 AS leaf", "3 AS place")
    shown = {"text": F.replace("text", F.lit("\n"), F.lit(""))}
    checked = check_rows(frame, Workspace(spark, "test"), ["doc_id", "source", "text"], "doc_id", "source", shown)
    return {r[0]: tuple(r)[1:] for r in checked.collect()}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2}, {"b": 1, "é": 1, "a": 1, None: 1}, {"a": 31, "B": 9, None: 4, "z": 1, "": 3}])
def test_proofs_match_hashing_by_hand(spark, sizes):
    # Made up texts; some are NULL, empty or repeated, and every third has a line break to lose.
    texts = [None, "", "same", "same", "two\nlines", "é\n😀"]
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7 % 101, source, texts[n % 6]))
            n += 1
    got = proofs(spark, rows)
    assert got == by_hand(rows)
    assert all(v[-1] == ("\n" not in (t or "")) for i, _, t in rows for v in [got[i]])


def test_empty_table_and_repeated_rows(spark):
    assert proofs(spark, [(1, "a", "x")][:0]) == {}
    twice = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, None)], "doc_id long, source string, text string")
    checked = check_rows(twice, Workspace(spark, "test"), ["doc_id", "source", "text"], "doc_id", "source").collect()
    assert len(checked) == 3 and all(r.verified for r in checked)
