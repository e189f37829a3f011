"""Token totals by source, language and tokenizer version, kept current by signed changes.

A batch of changes is reduced to one signed total for each group and stored as
the batch's own partition. Totals are additive, so the current ones are the sum
over all partitions, whatever order the batches came in. Committing a batch
again replaces its partition and changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.piece_codec import encode_texts
from starmill.llm.tables import Workspace, corpus_table, share_package

GROUP = ["source", "lang", "tokenizer"]
#: Stands for the tokenizer in rows of estimated counts.
ESTIMATE = "estimate"
SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, batch string"


def inserted(counts: DataFrame) -> DataFrame:
    """Changes for new texts, from rows (source, lang, tokenizer, n_tokens)."""
    return counts.select(*GROUP, F.lit(1).alias("docs"), F.coalesce("n_tokens", F.lit(0)).cast("long").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take texts with these counts out again."""
    return inserted(counts).withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")})


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for texts whose count, or group, was ``before`` and is now ``after``."""
    return deleted(before).union(inserted(after))


def commit(changes: DataFrame, table: str, batch: str) -> None:
    """Store the changes of one batch in the totals table; a repeated commit replaces its own, also if it is now empty."""
    # Spark replaces only partitions that get a row, so every batch has one that adds nothing.
    nothing = changes.sparkSession.range(1).select(*(F.lit(None).cast("string").alias(c) for c in GROUP), F.lit(0).alias("docs"), F.lit(0).alias("tokens"))
    (
        changes.union(nothing)
        .groupBy(*GROUP)
        .agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
        .withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(table)
    )


def totals(spark: SparkSession, table: str) -> DataFrame:
    """The current totals; groups whose texts are all gone are left out. NULL is a group of its own."""
    return (
        spark.read.schema(SCHEMA)
        .parquet(table)
        .groupBy(*GROUP)
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        .where("n_docs <> 0 OR n_tokens <> 0")
    )


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Each text's count with its group: (source, lang, tokenizer, n_tokens), a row for each input row.

    NULL and empty texts have no tokens. Other columns are ignored.
    """
    share_package(docs.sparkSession)
    # The row's group travels in place of its id, so nothing has to be joined back.
    group = F.struct(F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"))
    keyed = docs.select(F.to_json(group).alias("doc_id"), "text")
    counted = encode_texts(keyed, model_file, id_type="string").select("doc_id", F.size("ids").alias("n_tokens"))
    back = F.from_json("doc_id", "source string, lang string")
    return counted.select(back.alias("g"), "n_tokens").select(
        "g.source", "g.lang", F.lit(os.path.basename(model_file)).alias("tokenizer"), "n_tokens"
    )


def estimate_tokens(docs: DataFrame) -> DataFrame:
    """Rough counts that need no tokenizer, in the form of ``count_tokens``: a token for every four bytes of text."""
    size = F.octet_length(F.coalesce(F.col("text").cast("string"), F.lit("")))
    names = [F.col(c).cast("string").alias(c) for c in ("source", "lang")]
    return docs.select(*names, F.lit(ESTIMATE).alias("tokenizer"), F.ceil(size / 4).cast("long").alias("n_tokens"))


def corpus_token_totals(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Documents and tokens of each source and language.

    The totals table first gets quick estimates, so that it can be read while the
    corpus is tokenized. A second batch then takes them out and puts the true counts in.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table = f"{Workspace(spark, 'token-totals').folder}/totals"
    docs = corpus_table(spark, root, "documents")
    estimates = estimate_tokens(docs)
    commit(inserted(estimates), table, "estimated")
    commit(revised(estimates, count_tokens(docs, model_file)), table, "counted")
    return totals(spark, table)
