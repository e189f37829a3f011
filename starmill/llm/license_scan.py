"""Find licence names and licence notices in texts, with DataFrame functions only.

Names are looked up as phrases. Notices are found by an exact set-similarity
join of text blocks with notice templates: a block matches when it contains
enough of a template's words. The words of all templates are ordered by how many
texts have them. Whatever a block may lack, it must hold one of a template's
first, rarest words, so only texts with such a word are cut into blocks. A block
meets a template at the first word that they share. The words after its place, in
the block as in the template, bound what else they can share, and only pairs that
can still reach the threshold are compared in full.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.tables import corpus_table

#: Passages by label: one, or several of which any will do.
Notices = dict[str, str | list[str]]

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Passages of well-known public licence notices: openings, conditions and disclaimers. The warranty sentences of BSD and
#: MIT share too many words to tell one from the other; the liability sentences after them do.
NOTICES = {
    "apache": [
        "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an "
        "as is basis without warranties or conditions of any kind either express or implied see the license for the specific "
        "language governing permissions and limitations under the license",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
        "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special exemplary or "
        "consequential damages including but not limited to procurement of substitute goods or services loss of use data or "
        "profits or business interruption however caused and on any theory of liability whether in contract strict liability or "
        "tort including negligence or otherwise arising in any way out of the use of this software even if advised of the "
        "possibility of such damage",
    ],
    "cc-by": [
        "this work is licensed under a creative commons attribution international license",
        "you must give appropriate credit provide a link to the license and indicate if changes were made you may do so in any "
        "reasonable manner but not in any way that suggests the licensor endorses you or your use",
    ],
    "gpl": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
        "warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "the software is provided as is and the author disclaims all warranties with regard to this software including all implied "
        "warranties of merchantability and fitness",
        "in no event shall the author be liable for any special direct indirect or consequential damages or any damages whatsoever "
        "resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising "
        "out of or in connection with the use or performance of this software",
    ],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action "
        "of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the "
        "software",
    ],
    "mpl": [
        "this source code form is subject to the terms of the mozilla public license",
        "if a copy of the mpl was not distributed with this file you can obtain one at mozilla org mpl 2 0",
        "covered software is provided under this license on an as is basis without warranty of any kind either expressed implied or "
        "statutory including without limitation warranties that the covered software is free of defects merchantable fit for a "
        "particular purpose or non infringing",
    ],
}
#: Share of a template's distinct words that a block must contain.
CONTAINMENT = 0.8
#: Words from one block's start to the next, at least; doubled until a template fits. A block has two steps.
STEP = 32
_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """The words of a text, each followed by a space: letters, digits and non-ASCII, A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.ltrim(F.regexp_replace(F.concat(lower, F.lit(" ")), _OTHER, " "))


def _spaces(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(words: Column, n_words: Column, phrase: str) -> Column:
    """How often the phrase's words stand in a row, and the first and last word they start at."""
    # A piece starts at every place; the look-ahead leaves overlapping places apart.
    pieces = F.split(F.concat(F.lit(" "), words), f" (?={phrase} )")
    found = F.struct(
        (F.size(pieces) - 1).cast("long").alias("n"),
        _spaces(F.element_at(pieces, 1)).alias("first"),
        (n_words - _spaces(F.element_at(pieces, -1))).alias("last"),
    )
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))
    hit = F.concat(F.lit(" "), words).contains(f" {phrase} ")
    return F.when(hit, found).otherwise(none)


@dataclass
class Template:
    """A passage of a notice: its distinct words, those that fewest texts have first."""

    notice: str
    words: list[str]
    needed: int
    step: int

    @property
    def prefix(self) -> list[str]:
        """The words of which every match has one."""
        return self.words[: len(self.words) - self.needed + 1]


def _templates(texts: DataFrame, notices: Notices, containment: float) -> tuple[list[Template], list[str]]:
    """The templates, and all their words in the order that each of them has too: those that fewest texts have first."""
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    passages = [(k, p) for k, t in notices.items() for p in ([t] if isinstance(t, str) else t)]
    lists = [(k, words) for k, p in passages if (words := re.sub(_OTHER, " ", p.translate(lower)).split())]
    every = sorted({w for _, words in lists for w in words})
    held = F.array_intersect(F.split("words", " "), F.array(*map(F.lit, every)))
    # One row for each template word, however many texts there are.
    often = dict(texts.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    order = sorted(every, key=lambda w: (often.get(w, 0), w))
    found = []
    for notice, words in lists:
        held, step = set(words), STEP
        distinct = [w for w in order if w in held]
        while step < len(words):
            step *= 2
        found.append(Template(notice, distinct, math.ceil(containment * len(distinct) - 1e-9), step))
    return found, order


def _blocks(step: int, rare: list[str]) -> Column:
    """Blocks of two steps, so that any ``step`` words in a row lie whole in one; none without a rare word."""
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("list") - step - 1), F.lit(step))
    cut = F.transform(
        starts, lambda i: F.struct(F.lit(step).alias("step"), F.array_distinct(F.slice("list", i + 1, 2 * step)).alias("block"))
    )
    return F.when(F.arrays_overlap("list", F.array(*map(F.lit, rare))), cut).otherwise(F.slice(cut, 1, 0))


def matching_notices(texts: DataFrame, notices: Notices, containment: float) -> DataFrame:
    """The notices of which a block of each text contains a passage: (row, notices, containment), from (row, words)."""
    templates, order = _templates(texts, notices, containment)
    first = {s: sorted({w for t in templates if t.step == s for w in t.prefix}) for s in sorted({t.step for t in templates})}
    rare = F.array(*map(F.lit, sorted({w for words in first.values() for w in words})))
    # One row for each word of a template's prefix: as small as the templates.
    entries = texts.sparkSession.createDataFrame(
        [(w, t.step, t.notice, t.words, t.needed, t.words[:i]) for t in templates for i, w in enumerate(t.prefix)],
        "word string, step int, notice string, template array<string>, needed int, earlier array<string>",
    )
    ordered = F.array(*map(F.lit, order))
    least = min(t.needed for t in templates)
    blocks = (
        texts.select("row", F.split(F.rtrim("words"), " ").alias("list"))
        .where(F.arrays_overlap("list", rare))
        .select("row", F.inline(F.concat(*(_blocks(step, words) for step, words in first.items()))))
    )
    return (
        blocks.select("row", "step", F.array_intersect(ordered, "block").alias("known"))
        .where(F.size("known") >= least)
        .select("*", F.posexplode("known").alias("at", "word"))
        .join(F.broadcast(entries), ["word", "step"])
        # From their first shared word on, block and template must both have enough words left.
        .where((F.size("known") - F.col("at") >= F.col("needed")) & ~F.arrays_overlap("known", "earlier"))
        .withColumn("shared", F.size(F.array_intersect("known", "template")))
        .where("shared >= needed")
        .groupBy("row")
        .agg(F.collect_set("notice").alias("notices"), F.max(F.col("shared") / F.size("template")).alias("containment"))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: Notices = NOTICES,
    containment: float = CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label every text with the licences it names or quotes: a row for each input row.

    ``n_base`` counts the places of the phrases, ``first_word`` and ``last_word``
    are the first and last word that one starts at (from 0, else NULL), and
    ``base_labels`` their labels. ``labels`` adds those of the notices found;
    ``score`` is 1 for a phrase, else the best containment of a notice, else 0.
    A notice is a passage of any length, up to a whole licence, or a list of them.
    NULL and empty texts have no words and no labels. Rows may repeat; other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(F.col(id_col).cast("long"), text).alias("row"),
        normal_words(text).alias("words"),
    )
    n_words = _spaces(F.col("words"))
    names = {f"p{i}": (phrase, label) for i, (phrase, label) in enumerate(phrases.items())}
    places = texts.withColumn("n_words", n_words).select(
        "doc_id", "row", "n_words", *(phrase_places(F.col("words"), F.col("n_words"), p).alias(c) for c, (p, _) in names.items())
    )
    base = F.array_compact(F.array(*(F.when(F.col(f"{c}.n") > 0, F.lit(label)) for c, (_, label) in names.items())))
    found = matching_notices(texts.select("row", "words"), notices, containment)
    all_labels = F.array_union("base", F.coalesce("notices", F.array().cast("array<string>")))
    return (
        places.withColumn("base", F.array_distinct(base))
        .join(found, "row", "left")
        .select(
            "doc_id",
            "n_words",
            sum((F.col(f"{c}.n") for c in names), F.lit(0)).cast("long").alias("n_base"),
            F.array_min(F.array(*(F.col(f"{c}.first") for c in names))).alias("first_word"),
            F.array_max(F.array(*(F.col(f"{c}.last") for c in names))).alias("last_word"),
            F.array_join(F.sort_array("base"), ",").alias("base_labels"),
            F.array_join(F.sort_array(all_labels), ",").alias("labels"),
            F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
        )
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document's licence names and notices."""
    return scan_licenses(corpus_table(spark, root, "documents"))
