"""Exact deduplication with the heavy hitters split off.

Texts are compared by the SHA-256 of their normalised form.  A frequent-items
sketch (Misra-Gries counters, merged over partitions) names the digests that
may repeat most; their exact counts and winners are few and are broadcast, so
the copies of hot texts are settled where they lie.  Only the remaining
digests, whose groups the sketch proves small, are shuffled by digest.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktally.llm.staging import staged


def text_digest(text: str) -> F.Column:
    """SHA-256 in hex of a text with A-Z lower-cased; null counts as empty."""
    lowered = F.translate(
        F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.sha2(lowered, 256)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    frequent: int = 1_000, tracked: int = 10_000,
) -> DataFrame:
    """Name the row that stays for every row of ``docs``.

    Returns one row per input row: the id, ``keep_id`` (largest id with the
    same text), ``group_size``, ``kept`` and ``text_sha256``.  Null and empty
    texts are equal to each other.  Rows that repeat an id share its outcome;
    a row without an id stays only if no equal text has one.  Other columns of
    ``docs`` are ignored.  ``tracked`` bounds the sketch's counters and
    ``frequent`` the digests broadcast; neither changes the result.
    """
    digests = staged(
        docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256")),
        "text-digests",
    )
    top = digests.agg(
        F.expr(f"approx_top_k(text_sha256, {frequent}, {tracked})").alias("top")
    ).select(F.explode("top.item").alias("text_sha256"))
    winners = (
        digests.join(F.broadcast(top), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    winners = staged(winners, "frequent-texts")
    hot = digests.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    rest = (
        digests.join(F.broadcast(winners), "text_sha256", "left_anti")
        .withColumn("keep_id", F.max("doc_id").over(same))
        .withColumn("group_size", F.count("*").over(same))
    )
    return hot.unionByName(rest).select(
        F.col("doc_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def one_of_each(docs: DataFrame, repeated: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with one of all rows that share an id listed in ``repeated`` and a text."""
    if repeated.isEmpty():
        return docs
    listed = docs[id_col].eqNullSafe(repeated["repeated_id"])
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    single = (
        docs.join(repeated, listed, "left_semi")
        .select(row.alias("row"), text_digest(text_col).alias("digest"))
        .groupBy(F.col("row")[id_col], "digest")
        .agg(F.first("row").alias("row"))
        .select("row.*")
    )
    return docs.join(repeated, listed, "left_anti").union(single)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text; columns unchanged.

    The row with the largest id stays; of rows that repeat that id and the
    text, any one.  Rows that repeat an id with other texts are judged by
    their own texts.  Null and empty texts are equal to each other.
    """
    judged = (
        exact_duplicates(docs, id_col, text_col)
        .groupBy(F.col(id_col).alias("judged_id"), F.col("text_sha256").alias("judged_text"), "kept")
        .agg(F.count("*").alias("copies"))
        .where("not kept or copies > 1")
    )
    judged = staged(judged, "repeated-texts")
    dropped = judged.where("not kept")
    same = docs[id_col].eqNullSafe(dropped["judged_id"]) & (text_digest(text_col) == dropped["judged_text"])
    repeated = judged.where("kept").select(F.col("judged_id").alias("repeated_id")).distinct()
    return one_of_each(docs.join(dropped, same, "left_anti"), repeated, id_col, text_col)
