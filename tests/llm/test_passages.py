"""Removal of repeated passages and search for benchmark items, against brute force."""

import random
from collections import Counter

from starmill.llm.decontamination import find_items
from starmill.llm.substring_dedup import remove_repeats
from starmill.llm.tables import Workspace


def test_repeats_equal_brute_force(spark):
    # Made up: few different words, runs of one word, and passages moved between texts.
    draw = random.Random(5)
    texts = [[f"w{draw.randrange(60)}" for _ in range(draw.randrange(0, 160))] for _ in range(60)]
    for i in range(0, 60, 3):
        texts[i] += texts[(i * 7 + 1) % 60][: draw.randrange(20, 60)]
    texts.append(["run"] * 90)
    window = 12
    starts = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    expected = {}
    for doc, t in enumerate(texts):
        gone = {i + k for i in range(len(t) - window + 1) if starts[tuple(t[i : i + window])] > 1 for k in range(window)}
        expected[doc] = (len(t), len(gone), [w for i, w in enumerate(t) if i not in gone])
    frame = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    found = remove_repeats(frame, Workspace(spark, "t"), window=window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept.split()) for r in found} == expected


def test_repeats_in_odd_rows(spark, odd_texts):
    rows = remove_repeats(odd_texts, Workspace(spark, "t"), carried=["key", "row"]).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows if r.n_removed) == [(5, 60), (5, 60), (6, 60)]
    assert {r.kept for r in rows if r.doc_id == 6} == {"more"} and {(r.key, r.row) for r in rows} == {("x", 0)}
    assert remove_repeats(odd_texts.where("false"), Workspace(spark, "t")).count() == 0


def test_items_equal_brute_force(spark):
    draw = random.Random(9)

    def word():
        return f"w{draw.randrange(25)}"

    items = [("a", " ".join(word() for _ in range(14))), ("b", "W1, w2"), ("c", ""), ("d", None), (None, "w3"), ("e", "w9 w9 w9")]
    docs = [(i, " ".join(word() for _ in range(draw.randrange(60)))) for i in range(80)] + [(90, items[0][1] + "! " + items[0][1])]
    size, windows = 4, {}
    for item, text in items:
        words = (text or "").lower().replace(",", "").split()
        step = min(size, len(words))
        for i in range(len(words) - step + 1 if words and item else 0):
            windows.setdefault(tuple(words[i : i + step]), set()).add(item)
    expected = {}
    for doc, text in docs:
        words, hit, names = text.replace("!", "").split(), set(), set()
        for w, owners in windows.items():
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i : i + len(w)]) == w:
                    hit |= set(range(i, i + len(w)))
                    names |= owners
        expected[doc] = (len(words), len(hit), sorted(names))
    found = find_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"),
        Workspace(spark, "t"),
        window=size,
    )
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected


def test_items_in_odd_rows(spark, odd_texts):
    items = spark.createDataFrame([("a", "same3 same4 same5")], "item_id string, text string")
    rows = find_items(odd_texts, items, Workspace(spark, "t")).collect()
    assert sorted((r.doc_id, r.n_hit) for r in rows if r.n_hit) == [(5, 3), (5, 3), (6, 3)] and len(rows) == 9
    assert find_items(odd_texts, items.where("false"), Workspace(spark, "t")).where("n_hit > 0").count() == 0
