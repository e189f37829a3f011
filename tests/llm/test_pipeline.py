"""All stages on a small made-up corpus with odd rows, repeated ids and clashing columns."""

import random

import pytest

import corpus_pipeline
from starmill.llm.html_text import read_page
from starmill.llm.toxicity import train


def _text(seed, words=120):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(words))


PASSAGE, ITEM = _text("passage", 60), _text("item", 20)
TEXTS = {
    "plain": _text(1),
    "near": _text(1) + " end",
    "other": _text(2),
    "passage a": f"{_text(3)} {PASSAGE} {_text(4)}",
    "passage b": f"{_text(5)} {PASSAGE} {_text(6)}",
    "leak": f"{_text(7)} {ITEM}",
    "only": _text(8),
}


@pytest.fixture()
def corpus(spark, tmp_path):
    """Id 3 names two different texts and 5 a repeated row; other columns have names that the stages use."""
    rows = [(1, "plain"), (2, "near"), (3, "near"), (3, "other"), (4, "passage a"), (5, "passage b"), (5, "passage b"), (6, "leak"), (3, "leak"), (None, "only")]
    docs = spark.createDataFrame([(i, TEXTS[t], t) for i, t in rows] + [(7, None, "null"), (8, "", "empty")], "doc_id long, text string, name string")
    docs = docs.selectExpr("name AS n_words", "doc_id", "1 AS kept", "text", "array(2) AS row", "'x' AS carried_0", "3 AS found_name", "4.5 AS score", "CAST(NULL AS STRING) AS key")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_keep_columns_and_judge_each_text_by_itself(spark, corpus, model_file):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus).write.parquet(f"{corpus}/{name}")
        after = spark.read.parquet(f"{corpus}/{name}")
        assert after.dtypes == docs.dtypes
        docs, left[name] = after, sorted(r.n_words for r in after.select("n_words").collect())
    # One text of the pair of near copies stays, and the repeated row goes.
    assert len(left["toxicity"]) == 12
    kept = left["near copies"]
    assert len({"plain", "near"} & set(kept)) == 1 and kept.count("passage b") == 1 and {"other", "leak", "only", "null", "empty"} <= set(kept)
    texts = {r.n_words: r.text for r in docs.collect()}
    assert PASSAGE not in texts["passage a"] and PASSAGE not in texts["passage b"]
    # Id 3 leaks an item with one text; its other text stays.
    assert "leak" not in texts and texts["other"] == TEXTS["other"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, corpus).count() == docs.count()


def test_few_labels_do_not_condemn_every_text():
    calm, rude = ["a quiet walk by the river", "bread and soup for lunch"], ["you awful rotten fool"]
    for texts, toxic in ((calm, [0, 0]), (calm + rude, [0, 0, 1]), ([], [])):
        from starmill.llm.words import ALNUM_LOWER, word_blocks
        import pyarrow as pa

        (block,) = word_blocks(pa.array(["bread by the river"]), ALNUM_LOWER)
        assert train(texts, toxic).text_scores(block)[0] < 0.5


def test_deeply_nested_pages_are_read():
    page = read_page("<article>" + "<div>" * 3000 + "<p>The article's only paragraph, with enough words to count as prose.</p>" + "</div>" * 3000)
    assert "only paragraph" in page.text(page.best().path)
