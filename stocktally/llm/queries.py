"""Each operator applied to the tables of a folder, with digests in place of bulky columns."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.llm import bpe, decontaminate, exact_dedup, language, near_dedup, personal_data, repeats, token_store, toxicity, whitening
from stocktally.llm.url_filter import Rule, judge_urls
from stocktally.settings import scratch_path

EXACT_DUPLICATES_SQL = Path(__file__).with_name("exact_duplicates.sql").read_text()

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A stable fold number of each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with counts of what the exact patterns find."""
    docs = _documents(spark, folder)
    found = personal_data.find_personal_data(docs, personal_data.learn_field(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as an entropy-coded token store and list what it holds."""
    stored = token_store.store_documents(
        _documents(spark, folder), _tokenizer("byte_bpe_50k.json", tokenizers), scratch_path(spark, "token-store")
    )
    return stored.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def encoded_and_decoded(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    coded = bpe.encode_and_decode(_documents(spark, folder), _tokenizer("byte_bpe_50k.tiktoken", tokenizers))
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    docs = _documents(spark, folder)
    network = language.learn_languages(docs.where(_fold(3) != 1))
    found = language.predict_languages(docs, network)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with similarity and place."""
    return decontaminate.benchmark_leaks(
        _documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_fold(5) != 0)
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with the same text, for every document."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules that its aliases share."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the leading principal components, one row for each component."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    fitted = whitening.fit_whitening(embeddings)
    explained = F.lit((fitted.values / (fitted.trace or 1)).tolist()) if len(fitted.values) else F.array().cast("array<double>")
    return (
        whitening.whiten(embeddings, fitted)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
        .select(
            "vec_id", (F.col("i") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
            "whitened", F.get(explained, "i").alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold."""
    left = repeats.remove_repeats(_documents(spark, folder))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
