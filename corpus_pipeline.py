"""Clean a text corpus for language-model training, stage by stage.

Toxic documents, near copies, repeated passages and documents with benchmark
items go; what is left is encoded. Each stage works on all that the one before
it kept, and all but the last return the columns of the document table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.decontamination import find_items
from starmill.llm.ngram_join import link_near_copies
from starmill.llm.piece_codec import encode_texts
from starmill.llm.substring_dedup import remove_repeats
from starmill.llm.tables import Workspace, corpus_table, run_dir, share_package
from starmill.llm.toxicity import held_out, keep_harmless, learned_network


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network does not mark."""
    labels = corpus_table(spark, sf_dir, "labels").where(~held_out())
    return keep_harmless(docs, learned_network(corpus_table(spark, sf_dir, "documents"), labels))


def _ids_name_rows(docs: DataFrame) -> bool:
    return docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()


def _row_name(by_id: bool) -> Column:
    """What names a row: its id or, where ids repeat or are missing, a digest of id and text."""
    return F.col("doc_id") if by_id else F.xxhash64("doc_id", "text")


def _without(docs: DataFrame, name: Column, found: DataFrame) -> DataFrame:
    """The rows whose name is not in the one column of ``found``."""
    found = found.toDF("found_name")
    return docs.join(found, name == found["found_name"], "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Where ids repeat or are missing, each text is judged by itself, whatever other
    texts share its id, and any one text of a group stays; repeated rows go.
    """
    by_id = _ids_name_rows(docs)
    name, docs = _row_name(by_id), docs if by_id else docs.dropDuplicates(["doc_id", "text"])
    groups = link_near_copies(docs.select(name.alias("doc_id"), "text"), Workspace(spark, "near-copies"))
    return _without(docs, name, groups.where("doc_id <> component_id").select("doc_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; those left without a word go.

    ``n_chars``, where there is such a column, follows the text. NULL texts become empty.
    """
    # One column that holds all others cannot clash with the names used on the way.
    others = [F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *others).alias("row"))
    cut = remove_repeats(packed, Workspace(spark, "repeats"), carried=["row"]).where("n_removed < n_words OR n_words = 0")
    own = {"doc_id": F.col("doc_id"), "text": F.col("kept")}
    if "n_chars" in docs.columns:
        before = F.col(f"row.c{docs.columns.index('n_chars')}")
        own["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(before)
    return cut.select(*[own.get(c, F.col(f"row.c{i}")).alias(c) for i, c in enumerate(docs.columns)])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; each text is judged by itself, even if ids repeat."""
    name = _row_name(_ids_name_rows(docs))
    found = find_items(docs.select(name.alias("doc_id"), "text"), corpus_table(spark, sf_dir, "benchmark"), Workspace(spark, "leaks"))
    return _without(docs, name, found.where("n_hit > 0").select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document that is left."""
    share_package(spark)
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark items", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table, each to the stored result of the last."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = corpus_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
