"""Find benchmark items that leaked into documents.

Documents are searched with windows as long as the items.  A window can only
resemble an item if the document holds most of the item's shingles, so only
windows that line up with such shingles are looked at, each for the item that
it may hold.  Each gets a 63-bit SimHash.  Fingerprints are cut into
one block more than the search radius has bits: two within the radius must
agree on a whole block, so joining on blocks finds all of them.  The weighted
similarity of the full shingle lists then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.llm.staging import staged

WORDS = 5
SIMILARITY = 0.75
# Two lists at similarity 0.75 differ in 11 of 63 bits on average, with a deviation of 3.
RADIUS = 20
BLOCK_BITS = 3
# Shingles of the items that a broadcast may hold; with more, both sides are shuffled.
BROADCAST_ROWS = 2_000_000


def shingles(text: str) -> Column:
    """Hashes of each five consecutive lower-cased words, in order; fewer words make one."""
    words = f"array_remove(split(lower(coalesce({text}, '')), '[ \\\\t-\\\\r]+'), '')"
    return F.expr(
        f"transform(array({words}), w -> if(size(w) = 0, array(), transform("
        f"sequence(1, greatest(size(w) - {WORDS - 1}, 1)), i -> xxhash64(slice(w, i, {WORDS})))))[0]"
    )


def fingerprint(hashes: str) -> Column:
    """SimHash: each bit is the majority of that bit over all hashes."""
    return F.expr(
        f"aggregate(sequence(0, {(RADIUS + 1) * BLOCK_BITS - 1}), 0L, (bits, b) -> bits | if("
        f"2 * size(filter({hashes}, x -> getbit(x, b) = 1)) > size({hashes}), shiftleft(1L, b), 0L))"
    )


def weighted_similarity(left: str, right: str) -> Column:
    """Weighted Jaccard similarity of two lists, each shingle weighing its number of uses."""
    return F.expr(
        f"transform(array(aggregate(array_intersect({left}, {right}), 0, (n, s) -> n + least("
        f"size(filter({left}, x -> x = s)), size(filter({right}, x -> x = s))))),"
        f" n -> n / (size({left}) + size({right}) - n))[0]"
    )


def _blocks() -> Column:
    """``block, bits`` of a fingerprint, one row each."""
    return F.expr(
        f"inline(transform(sequence(0, {RADIUS}), b -> struct(b as block,"
        f" shiftrightunsigned(print, b * {BLOCK_BITS}) & {2**BLOCK_BITS - 1} as bits)))"
    )


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``doc_id, item_id, similarity, first_word`` of each benchmark item found in a document.

    An item is found where a window of its length has a weighted shingle
    similarity of 0.75 or more; the best place is reported.  Null, empty and
    wordless texts match nothing.  An item of one to four words is found only
    as a whole document.  Repeated rows of either table report a pair once.
    """
    items = staged(
        benchmark.select(F.col(item_col).alias("item_id"), shingles(item_text_col).alias("item"))
        .where("size(item) > 0")
        .distinct()
        .withColumn("length", F.size("item"))
        .withColumn("print", fingerprint("item")),
        "benchmark-items",
    )
    marks = items.select("item_id", "length", F.posexplode("item").alias("offset", "shingle"))
    if marks.count() <= BROADCAST_ROWS:
        marks = F.broadcast(marks)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # A window that reaches the similarity shares at least that part of the item's shingles.
    places = (
        docs.select("doc_id", F.posexplode(shingles("text")).alias("position", "shingle"))
        .join(marks, "shingle")
        .groupBy("doc_id", "item_id", "length")
        .agg(
            F.collect_set("offset").alias("offsets"),
            F.collect_set(F.expr("greatest(position - offset, 0)")).alias("first_words"),
        )
        .where(f"size(offsets) >= {SIMILARITY} * length")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "length", "first_words")).alias("places"))
    )
    windows = staged(
        docs.join(staged(places, "shared-shingles"), "doc_id")
        .select("doc_id", "places", shingles("text").alias("shingles"))
        .select("doc_id", "shingles", F.inline("places"))
        .select("doc_id", "item_id", "length", "shingles", F.explode("first_words").alias("first_word"))
        .select(
            "doc_id", "item_id", "first_word", F.expr("slice(shingles, first_word + 1, length)").alias("window")
        )
        .withColumn("print", fingerprint("window")),
        "document-windows",
    )
    pairs = (
        windows.select("doc_id", "item_id", "first_word", "window", "print", _blocks())
        .join(
            items.select("item_id", "item", F.col("print").alias("item_print"), _blocks()),
            ["item_id", "block", "bits"],
        )
        .where(f"bit_count(print ^ item_print) <= {RADIUS}")
        # One of the blocks on which a pair agrees speaks for it.
        .where(
            f"block = array_position(transform(sequence(0, {RADIUS}), b -> shiftrightunsigned("
            f"print ^ item_print, b * {BLOCK_BITS}) & {2**BLOCK_BITS - 1}), 0L) - 1"
        )
    )
    return (
        pairs.withColumn("similarity", weighted_similarity("window", "item"))
        .where(f"similarity >= {SIMILARITY}")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best"))
        .select(
            F.col("doc_id").alias(id_col), "item_id", "best.similarity",
            (-F.col("best.place")).alias("first_word"),
        )
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item; columns unchanged.

    Null, empty and wordless texts stay, and so do rows without an id.
    """
    leaked = benchmark_leaks(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(leaked, id_col, "left_anti").select(*docs.columns)
