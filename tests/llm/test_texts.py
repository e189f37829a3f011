"""Encoding, quality, toxicity, licences, pages, conversations and token totals."""

import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmill.llm.chat_windows import format_conversations, read_conversations
from starmill.llm.html_text import extract_texts
from starmill.llm.license_scan import NOTICES, scan_licenses
from starmill.llm.piece_codec import KEPT_WORDS, _encoded, codec, encode_texts
from starmill.llm.quality_bands import band_limits, quality_bands
from starmill.llm.tables import Workspace
from starmill.llm.token_totals import commit, corpus_token_totals, deleted, inserted, revised, totals
from starmill.llm.toxicity import score_toxicity, train
from starmill.llm.words import ALNUM_LOWER, all_words, text_bytes, words_of


def test_pieces_equal_the_library(spark, odd_texts, model_file):
    extra = ["  two  spaces ", "▁mark", "a\x00b", "<s> <0x0A>", "x" * 300, "日本語 𐍈𐍈", "\r\n\n tab\t"]
    docs = odd_texts.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(extra, 20)), "doc_id long, text string"))
    library = codec(model_file).library
    texts = {(r.doc_id, r.text or "") for r in docs.collect()}
    rows = encode_texts(docs, model_file, decoded=True).collect()
    assert len(rows) == docs.count()
    for doc, text in texts:
        found = next(r for r in rows if r.doc_id == doc)
        assert found.ids == library.encode(text) and found.text == library.decode(found.ids)


def test_a_difference_from_the_library_stops_the_job(spark, model_file):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(9)] + [(9, "spoilt")], "doc_id long, text string").coalesce(1)

    def spoil(batches):
        coder = codec(model_file)
        ids, _ = coder.encode(["spoilt"])
        coder.ids[coder.used - len(ids) : coder.used] += 1
        yield from encode.func(batches, **encode.keywords)

    with patch.object(type(texts), "mapInArrow", lambda frame, f, schema: f):
        encode = encode_texts(texts, model_file)
    try:
        with pytest.raises(ValueError, match="text 9 is encoded differently"):
            list(spoil(texts.toArrow().to_batches()))
    finally:
        codec(model_file).forget()


def test_quality_rejects_repeats_and_noise(spark, odd_texts):
    draw = random.Random(1)
    # Made up: prose-like text, one line over and over, and random characters.
    prose = " ".join(draw.choice(["river", "stone", "walks", "over", "green", "hill", "and", "the", "old"]) + str(draw.randrange(40)) for _ in range(400))
    noise = " ".join("".join(chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(12)) for _ in range(90))
    docs = spark.createDataFrame([(1, prose), (2, "all the same here\n" * 90), (3, noise)], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality_bands(docs).collect()}
    assert rows[1].kept and not rows[2].kept and rows[2].base_failed and rows[2].n_dup_lines == 89
    assert not rows[3].base_failed and not rows[3].kept
    assert [r.n_words for r in quality_bands(odd_texts).orderBy("doc_id").limit(4).collect()] == [0, 0, 0, 1]


def test_quality_sees_a_bad_stretch_in_a_long_text(spark):
    draw = random.Random(3)
    # Made up: varied words, and 12 KB of random characters in the middle of 100 KB of them.
    names = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randrange(2, 9))) for _ in range(3_000)]
    prose = " ".join(names[int(3_000 * draw.random() ** 3)] for _ in range(16_000))
    noise = " ".join("".join(chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(12)) for _ in range(330))
    docs = spark.createDataFrame([(1, prose), (2, prose[:50_000] + noise + prose[50_000:])], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality_bands(docs).collect()}
    assert rows[1].kept and not rows[2].base_failed and rows[2].bad_chunks < 0.3 and not rows[2].kept


def test_quality_limits_come_from_the_corpus(spark):
    draw = random.Random(5)
    names = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randrange(2, 9))) for _ in range(2_000)]

    def text(variety):
        return " ".join(draw.choice(names[:variety]) for _ in range(400))

    # Made up: ordinary texts, one of which has many exact copies, and a few that use far fewer words.
    texts = [text(2_000) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts + [texts[0]] * 200 + [text(60) for _ in range(4)])), "doc_id long, text string")
    rows = quality_bands(docs).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows if not r.kept] == [280, 281, 282, 283] and not any(r.base_failed for r in rows)
    assert all(r.ratio < band_limits(2_000)[1] for r in rows)
    assert quality_bands(docs.limit(0)).count() == 0


def test_toxicity_learns_terms_and_their_forms(spark, odd_texts):
    draw = random.Random(2)

    def text(bad):
        words = [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.choice('lmnrst')}{draw.randrange(60)}" for _ in range(60)]
        for i in draw.sample(range(60), 4 if bad else 0):
            words[i] = "grumblefoul" + draw.choice(["", "ed", "ing", "ish", str(draw.randrange(99))])
        return " ".join(words)

    labels = [i % 2 for i in range(400)]
    network = train([text(b) for b in labels], labels)
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(200)], "doc_id long, text string")
    right = score_toxicity(docs, network).where((F.col("score") >= 0.5) == (F.col("doc_id") % 2 == 1)).count()
    assert right >= 190
    assert [r.score for r in score_toxicity(odd_texts, network).orderBy("doc_id").limit(3).collect()] == [0, 0, 0]


def test_licences(spark, odd_texts):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and documentation files"
    docs = spark.createDataFrame([(1, "MIT License, mit license."), (2, notice), (3, "a summit license")], "doc_id long, text string")
    rows = [tuple(r) for r in scan_licenses(docs).orderBy("doc_id").collect()]
    assert rows[0] == (1, 4, 2, 0, 2, "mit", "mit", 1.0)
    assert rows[1][2:7] == (0, None, None, "", "mit") and 0.8 <= rows[1][7] < 1
    assert rows[2][1:] == (3, 0, None, None, "", "", 0.0)
    assert scan_licenses(odd_texts).count() == 9 and scan_licenses(odd_texts.where("false")).count() == 0


def test_licence_passages_of_any_length_and_place(spark):
    # Made up: words around real licence passages, so that they start at any place of a block.
    whole = {k: ". ".join(passages) for k, passages in NOTICES.items()}
    docs = [(i, k, f"{'word ' * (i * 37 % 130)}{text.upper()} {'word ' * 90}") for i, (k, text) in enumerate(sorted(whole.items()) * 3)]
    docs += [(100 + i, k, "word " * (i * 23 % 64) + p) for i, (k, p) in enumerate((k, p) for k, v in NOTICES.items() for p in v)]
    frame = spark.createDataFrame(docs, "doc_id long, label string, text string")
    expected = {i: k for i, k, _ in docs}
    assert {r.doc_id: r.labels for r in scan_licenses(frame, phrases={"no such phrase": "x"}).collect()} == expected
    found = scan_licenses(frame.where("doc_id < 100"), phrases={"no such phrase": "x"}, notices=whole).collect()
    assert {r.doc_id: r.labels for r in found} == {i: k for i, k in expected.items() if i < 100}
    middle = {"x": " ".join(f"m{i}" for i in range(50))}
    shifted = spark.createDataFrame([(i, "word " * i + middle["x"] + " word" * 70) for i in range(64)], "doc_id long, text string")
    assert scan_licenses(shifted, notices=middle).where("labels = 'x' AND score = 1").count() == 64


def test_licence_join_equals_comparing_every_block(spark):
    draw = random.Random(8)
    # Made up: three notices with shared words, and texts that hold scrambled parts of them.
    words = [f"t{i}" for i in range(40)]
    notices = {str(n): " ".join(draw.sample(words, 20)) for n in range(3)}
    texts = []
    for i in range(150):
        part = draw.sample(notices[str(i % 3)].split(), draw.randrange(12, 21))
        texts.append((i, ["x"] * draw.randrange(70) + part + draw.sample(words, 3) + ["y"] * 30))
    expected = {}
    for i, text in texts:
        blocks = [set(text[a : a + 64]) for a in range(0, max(1, len(text) - 32), 32)]
        expected[i] = ",".join(n for n, t in notices.items() if any(len(b & set(t.split())) >= 16 for b in blocks))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs, notices=notices).collect()} == expected
    assert 30 < sum(map(bool, expected.values())) < 150


def test_pages_follow_their_host(spark):
    body = "<p>One long paragraph of the article, number {0}.</p><p>Then &amp; another\n one.</p>"
    page = '<html><nav>Menu</nav><div class="post-{0}">' + body + '</div><div class="comments"><p>First!</p></div><footer>f</footer>'
    short = '<div class="side note"><p>Much longer text beside the article that would win on this page alone, {}.</p></div><div class="post-9"><p>Hi</p></div>'
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(5)] + [(9, "http://a.example/y", short), (10, None, None), (11, "", "<p")]
    found = extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), Workspace(spark, "t"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[3] == "One long paragraph of the article, number 3.\n\nThen & another one."
    assert texts[9] == "Hi" and texts[10] == ""


def test_pages_keep_the_whole_article(spark):
    intro, body = "A short introduction to the story.", "The story itself, which is much longer than its introduction. " * 5
    both = f"<p>{intro}</p><p>{body}</p>"
    beside = '<nav>Menu</nav><div class="related-posts"><p>Another story that is told elsewhere.</p></div><footer>Imprint</footer>'
    comments = f'<div id="comments"><p>{body * 3}</p></div>'
    pages = [
        f'<div class="content has-sidebar">{both}</div>',
        f'<article class="post comments-open">{both}</article>',
        f'<article class="post widget">{both}</article>',
        f"<form><div>{both}</div>{beside}</form>",
        f'<div class="sidebar content"><main>{both}</main></div>',
        f'<div class="post"><div class="intro">{intro}</div><div class="body">{body}</div></div>',
        f'<div class="post"><div class="intro"><p>{intro}</p></div><div class="row"><div class="body"><p>{body}</p></div></div></div>',
        f'<div class="post">{both}</div>{comments}',
        f'<article>{both}</article><div class="sidebar"><article><p>Elsewhere: a teaser.</p></article></div>',
    ]
    rows = [(i, f"http://{i}.example/", f"<html><body>{beside}{page}{beside}</body></html>") for i, page in enumerate(pages)]
    found = extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), Workspace(spark, "t"))
    assert {r.page_id: r.text for r in found.collect()} == dict.fromkeys(range(len(pages)), f"{intro}\n\n{body.strip()}")


def test_conversations_read_back(spark):
    # Made up: turns that imitate the marks of the template.
    turns = [(1, i, "system" if not i else ("user", "assistant")[i % 2 == 0], f"<|end|> <\\| {i} " + "word " * (i * 7 % 50)) for i in range(60)]
    turns += [(2, 0, None, None), (2, None, "assistant", "x"), (2, 0, None, None)]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 200, 60)
    assert formatted.where("conv_id = 1").count() > 3
    rows = {r.conv_id: r for r in read_conversations(formatted).collect()}
    assert [(t.role, t.text) for t in rows[1].turns] == [t[2:] for t in turns[:60]]
    assert rows[1].targets == [t[3] for t in turns[:60] if t[2] == "assistant"]
    assert [(t.role, t.text) for t in rows[2].turns] == [("assistant", "x"), ("", ""), ("", "")]


def test_conversation_texts_fit_the_budget(spark, model_file):
    library = codec(model_file).library
    # Made up: long words, text without spaces, and a system turn that is repeated.
    said = ["incomprehensibilities " * 9, "吾輩は猫である名前はまだ無い" * 4, "ok", "a <|b|> c " * 6]
    turns = [(c, i, ("user", "assistant")[i % 2], said[i * i % 7 % 4]) for c in (1, 2) for i in range(1, 50)]
    turns += [(1, 0, "system", "Answer briefly and politely. " * 12), (3, 0, "user", "hi"), (3, 1, "user", "猫" * 900), (3, 2, "assistant", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(frame, 400, 100, model_file=model_file).orderBy("conv_id", "part").collect()
    sizes = [(r.conv_id, len(library.encode(r.text))) for r in formatted]
    assert max(n for c, n in sizes if c < 3) <= 400 and max(n for c, n in sizes if c == 1) > 250
    assert [n > 400 for c, n in sizes if c == 3] == [False, True, False]
    assert all("Answer briefly" in r.text for r in formatted if r.conv_id == 1)
    assert any(r.repeated > 1 for r in formatted if r.conv_id == 1)
    assert [r.text[s.start : s.start + s.length] for r in formatted if r.conv_id == 2 for s in r.loss] == [
        t[3].replace("<|", "<\\|") for t in turns if t[0] == 2 and t[2] == "assistant"
    ]


def test_token_totals_follow_changes(spark):
    table = Workspace(spark, "t").folder + "/totals"

    def counts(*rows):
        return spark.createDataFrame(rows, "source string, lang string, tokenizer string, n_tokens long")

    first = counts(("a", "en", "v1", 10), ("a", "en", "v1", 5), ("b", None, "v1", 7))
    commit(inserted(first), table, "1")
    commit(revised(counts(("a", "en", "v1", 5)), counts(("a", "en", "v1", 8))).union(deleted(counts(("b", None, "v1", 7)))), table, "2")
    for _ in range(2):
        assert [tuple(r) for r in totals(spark, table).collect()] == [("a", "en", "v1", 2, 18)]
        commit(inserted(first), table, "1")
    before = sorted(map(str, totals(spark, table).collect()))
    commit(inserted(first), table, "3")
    assert sorted(map(str, totals(spark, table).collect())) != before
    commit(inserted(first.limit(0)), table, "3")
    assert sorted(map(str, totals(spark, table).collect())) == before


def test_estimates_give_way_to_counts(spark, tmp_path, model_file):
    # Made-up rows: NULL and empty texts count as documents without tokens.
    docs = [("a", "en", "one two three"), ("a", "en", None), ("b", None, ""), (None, "de", "vier")]
    spark.createDataFrame(docs, "source string, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = codec(model_file).library
    expected = {("a", "en", 2, len(library.encode(docs[0][2]))), ("b", None, 1, 0), (None, "de", 1, len(library.encode("vier")))}
    found = corpus_token_totals(spark, str(tmp_path), model_file).collect()
    assert {(r.source, r.lang, r.n_docs, r.n_tokens) for r in found} == expected and len(found) == 3


def test_words_cut_piecewise_are_the_same_in_less_memory():
    draw = random.Random(3)
    texts = ["", *(" ".join(f"Invented{draw.randrange(999)}" for _ in range(draw.randrange(9000))) for _ in range(60)), None]
    column, found, peak = pa.array(texts, pa.string()), [], []
    data, at = text_bytes(column)
    for cut in (lambda: all_words(column, ALNUM_LOWER), lambda: words_of(0, data, at, ALNUM_LOWER)):
        tracemalloc.start()
        found.append(cut())
        peak.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    for part in ("offsets", "start", "end", "first", "hashes"):
        assert np.array_equal(getattr(found[0], part), getattr(found[1], part)), part
    assert 2 * peak[0] < peak[1]


def test_encoding_leaves_few_words_in_the_worker(model_file):
    # Invented words, each of them different.
    texts = [" ".join(f"w{i}x{k}" for k in range(300)) for i in range(KEPT_WORDS // 300 + 10)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    ids = [row for part in _encoded(iter([batch]), model_file, False) for row in part.column(1).to_pylist()]
    assert ids == codec(model_file).library.encode(texts)
    assert len(codec(model_file).known) <= KEPT_WORDS
