"""Near-copy groups against a brute-force comparison of all pairs."""

import random

from starmill.llm.components import connected_components
from starmill.llm.ngram_join import link_near_copies
from starmill.llm.tables import Workspace


def brute_force(texts):
    sets = {}
    for doc, text in texts:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {(d, len(s), label[d]) for d, s in sets.items()}


def test_groups_equal_brute_force(spark):
    # Made up: texts with a few words changed, so that some pairs lie just around the threshold.
    draw = random.Random(3)
    texts = [(0, None), (1, ""), (2, "a b"), (3, "A  b"), (4, "a b c")]
    for source in range(6):
        words = [f"v{draw.randrange(4000)}" for _ in range(40 + 30 * source)]
        for copy in range(12):
            new = list(words)
            for _ in range(draw.randrange(4)):
                new[draw.randrange(len(new))] = f"n{draw.randrange(9)}"
            texts.append((100 * source + 10 + copy, " ".join(new)))
    found = link_near_copies(spark.createDataFrame(texts, "doc_id long, text string"), Workspace(spark, "t"))
    assert {tuple(r) for r in found.collect()} == brute_force(texts)


def test_odd_rows_and_empty_table(spark, odd_texts):
    work = Workspace(spark, "t")
    rows = sorted(tuple(r) for r in link_near_copies(odd_texts, work).collect())
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5, 5, 6, 7, 8]
    assert {r[0]: r[2] for r in rows} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    assert link_near_copies(odd_texts.where("false"), work).count() == 0


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (8, 7), (1, 1)], "a long, b long")
    found = {tuple(r) for r in connected_components(edges, Workspace(spark, "t")).collect()}
    assert found == {(3, 3), (4, 3), (5, 3), (9, 3), (7, 7), (8, 7)}
