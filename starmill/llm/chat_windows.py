"""Format conversations as training texts that fit a token budget.

Running sums of the turns' pieces cut a conversation into stretches at turn
boundaries. Each stretch becomes one text: the opening system turn, some turns
of history repeated from before it, and its own turns. Only the assistant texts
of its own turns count for the loss, so each is learned from once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmill.llm.piece_codec import piece_counts
from starmill.llm.tables import share_package

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Put a backslash into ``<|``, so no text can hold a mark; ``<\\|`` gets another one."""
    return F.when(text.contains("|"), F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")).otherwise(text)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, budget: int = 2_048, history: int = 512, model_file: str | None = None) -> DataFrame:
    """Training texts of all conversations, from rows (conv_id, turn, role, text).

    Returns (conv_id, part, text, repeated, loss): the texts of a conversation in
    order, the number of turns at the start of each that repeat earlier ones, and
    the places of its targets as (start, length) in characters. A text has at most
    ``budget`` pieces of the vocabulary, marks, repeated turns and the system turn
    included, and up to ``history`` of them repeat the turns just before. Turns are
    never cut: one that does not fit beside the system turn has a text of its own,
    which exceeds the budget. Turns follow by number, NULL first, then role and
    text; repeated rows are turns of their own. NULL text and role count as empty,
    and rows without a conv_id form one conversation. Other columns are ignored.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    share_package(turns.sparkSession)
    clean = turns.select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    talk = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = talk.rowsBetween(W.unboundedPreceding, W.currentRow)
    safe = escape(F.col("text"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    piece = F.concat(head, safe, F.lit(END))
    system = F.coalesce(F.first(F.when(F.col("role") == "system", F.col("tokens"))).over(so_far), F.lit(0))
    # The system turn stands in front of every text, so the others share what it leaves.
    room = F.when(F.col("system") < budget, budget - F.col("system")).otherwise(budget)
    stretch = F.col("room") - F.least(F.lit(history), F.floor(F.col("room") / 2))
    entered = F.coalesce(F.lag("stretch").over(talk) != F.col("stretch"), F.lit(True))
    # Only a stretch's last turn can reach beyond the room; it then gets a text of its own.
    beyond = (F.col("end") - F.col("from") > F.col("room")) & (F.col("start") > F.col("from"))
    own = (
        clean.withColumn("tokens", piece_counts(piece, model_file))
        .withColumn("head", F.char_length(head))
        .withColumn("size", F.char_length(safe))
        .withColumn("chars", F.col("head") + F.col("size") + len(END))
        .withColumn("at", F.row_number().over(talk))
        .withColumn("offset", F.sum("chars").over(so_far) - F.col("chars"))
        .withColumn("system", system)
        .withColumn("end", F.sum("tokens").over(so_far) - F.col("system"))
        .withColumn("start", F.greatest(F.lit(0), F.col("end") - F.col("tokens")))
        .withColumn("room", room)
        .withColumn("stretch", F.floor(F.col("start") / stretch))
        .withColumn("entered", F.when(entered, F.col("start")))
        .withColumn("from", F.max("entered").over(so_far))
        .withColumn("part", F.col("stretch") * 2 + beyond.cast("int"))
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "start", "offset", "head", "size", "role", piece.alias("piece")))).alias("own"),
            F.min("start").alias("start"),
            (F.first("room") - F.max("end") + F.min("start")).alias("left"),
        )
    )
    texts = W.partitionBy("conv_id").orderBy("part")
    first = F.col("own")[0]
    opening = F.first(F.when((first["at"] == 1) & (first["role"] == "system"), first["piece"]))
    # Turns before the last text's own never fit into the history.
    near = F.filter("before", lambda t: F.col("start") - t["start"] <= F.least(F.lit(history), F.col("left")))
    front = F.when(F.col("shown")[0]["at"] > 1, F.coalesce("opening", F.lit(""))).otherwise("")
    shift = F.char_length("front") - F.col("shown")[0]["offset"]
    return (
        own.withColumn("before", F.lag("own").over(texts))
        .withColumn("opening", opening.over(texts.rowsBetween(W.unboundedPreceding, W.currentRow)))
        .withColumn("shown", F.coalesce(F.concat(near, "own"), "own"))
        .withColumn("front", front)
        .select(
            "conv_id",
            "part",
            F.concat("front", F.array_join("shown.piece", "")).alias("text"),
            (F.size("shown") - F.size("own") + (F.col("front") != "").cast("int")).alias("repeated"),
            F.transform(
                F.filter("own", lambda t: t["role"] == "assistant"),
                lambda t: F.struct((t["offset"] + t["head"] + shift).alias("start"), t["size"].alias("length")),
            ).alias("loss"),
        )
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their training texts: (conv_id, turns, targets, formatted_chars).

    ``turns`` holds each turn's role and text once, ``targets`` the texts under the
    loss mask, both in order.
    """
    pieces = F.filter(F.split("text", r"<\|turn\|>"), lambda p: p != "")
    new = F.slice(pieces, F.col("repeated").cast("int") + 1, F.greatest(F.lit(0), F.size(pieces)))
    ending = len(TEXT)
    turns = F.transform(
        new,
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(
                F.substr(
                    p,
                    F.char_length(F.substring_index(p, TEXT, 1)) + ending + 1,
                    F.char_length(p) - F.char_length(F.substring_index(p, TEXT, 1)) - ending - len(END),
                )
            ).alias("text"),
        ),
    )
    masked = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"].cast("int") + 1, s["length"])))
    parts = formatted.select("conv_id", "part", turns.alias("turns"), masked.alias("targets"), F.char_length("text").alias("chars"))
    return (
        parts.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("part", "turns", "targets"))).alias("parts"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.targets").alias("targets"), "formatted_chars")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the texts."""
    back = read_conversations(format_conversations(turns))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("targets", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
