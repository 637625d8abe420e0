"""Every operator on odd rows: nulls, empty and long texts, repeats, empty tables, clashing columns."""

import os
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from stocktally.llm import bpe, decontaminate, exact_dedup, language, near_dedup, personal_data, token_store, toxicity
from stocktally.llm.licences import default_templates, file_licences
from stocktally.llm.toxicity import ToxicityModel
from stocktally.llm.url_filter import Rule, judge_urls, resolved
from stocktally.settings import scratch_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]
LONG = "one long text that never seems to end " * 8_000
TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "Equal Text"), (6, "equal text"), (7, LONG),
    (8, "é 漢字 <|endoftext|>  two  spaces\n x"), (9, "equal text"), (9, "equal text"), (None, "no id at all"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows made up for these tests, with columns named like those that operators add."""
    extra = ["keep_id", "component_id", "family", "score", "ids", "size", "text_sha256", "licence"]
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string")
    return rows.select("*", *(F.lit("x").alias(name) for name in extra))


def operators(spark):
    items = spark.createDataFrame([(1, "word"), (2, None), (3, "no such words in any text here")], "item_id long, text string")
    model = ToxicityModel(b"plain words", b"rude words plain words", (1.0,) + (0.0,) * 7)
    field = personal_data.train_field(["write to someone@example.com or +1 (555) 010-0000 today"])
    network = language.train_network([b"the word and text", b"das Wort und Text"], ["en", "de"], steps=20)
    return {
        "exact": exact_dedup.exact_duplicates,
        "near": near_dedup.near_duplicates,
        "leaks": lambda docs: decontaminate.benchmark_leaks(docs, items),
        "bpe": lambda docs: bpe.encode_and_decode(docs, f"{TOKENIZERS}/byte_bpe_50k.tiktoken"),
        "store": lambda docs: token_store.store_documents(
            docs, f"{TOKENIZERS}/byte_bpe_50k.json", scratch_path(spark, "store")
        ),
        "language": lambda docs: language.predict_languages(docs, network),
        "toxicity": lambda docs: toxicity.score_toxicity(docs, model),
        "personal": lambda docs: personal_data.find_personal_data(docs, field),
        "licences": lambda docs: file_licences(
            docs.withColumn("path", F.concat(F.lit("a/"), "doc_id")), default_templates(spark)
        ),
    }


NAMES = ["exact", "near", "leaks", "bpe", "store", "language", "toxicity", "personal", "licences"]


@pytest.mark.parametrize("name", NAMES)
def test_every_row_has_a_result(spark, docs, name):
    found = operators(spark)[name](docs).collect()
    if name == "leaks":
        assert [(r.doc_id, r.item_id) for r in found] == [(4, 1)]
    else:
        assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in TEXTS)


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(spark, docs, name):
    assert operators(spark)[name](docs.where("false")).count() == 0


def test_filters_keep_columns_and_clean_rows(spark, docs):
    model = ToxicityModel(b"a", b"a", (0.0,) * 7 + (-5.0,))
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    exact = exact_dedup.drop_exact_duplicates(docs)
    near = near_dedup.drop_near_duplicates(docs)
    clean = decontaminate.drop_leaked(docs, items)
    kept = toxicity.drop_toxic(docs, model)
    assert exact.columns == near.columns == clean.columns == kept.columns == docs.columns
    # Rows repeated whole are one document.
    assert sorted(str(r.doc_id) for r in exact.collect()) == ["2", "3", "4", "7", "8", "9", "None"]
    assert sorted(str(r.doc_id) for r in near.collect()) == ["1", "2", "3", "4", "5", "7", "8", "None"]
    again = docs.where("doc_id = 9 or doc_id = 8")
    assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(again).collect()) == [8, 9]
    assert clean.count() == len(TEXTS) - 1 and kept.count() == len(TEXTS)


def test_urls(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("block", "net", "/fr/")]
    link = '<link rel="canonical" href="https://bad.net/fr/1">'
    pages = spark.createDataFrame(
        [
            (1, "http://Example.com/en/a?x", ""), (2, "https://other.com/en/a", None), (3, None, ""), (4, "no scheme", ""),
            (5, "http://good.org/x", link), (6, "http://good.org/y", ""), (7, "https://www.good.org/x.html", ""),
            (8, "http://notexample.com/en/", ""), (9, "http://x.com", ""),
        ],
        "page_id long, url string, html string",
    ).withColumn("verdict", F.lit("clash"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {
        1: ("example.com", "/en/a", "example.com/en/", "block"), 2: ("other.com", "/en/a", "com/", "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("good.org", "/x", None, "block"), 6: ("good.org", "/y", None, "allow"),
        7: ("www.good.org", "/x.html", None, "block"), 8: ("notexample.com", "/en/", "com/", "allow"),
        9: ("x.com", "", None, "allow"),
    }
    assert judge_urls(pages.where("false"), rules).count() == 0


def test_relative_links_reach_their_address(spark):
    page = "https://good.org/a/b/c.html?q#f"
    targets = [
        "/fr/1", "d", "./d?x=http://y", "../d#e", "../../../d", "..", ".", "d/./e/../f/", "?z", "#z", "//bad.net/fr/1",
        "http://bad.net/x",
    ]
    rows = spark.createDataFrame([(page, t) for t in targets] + [("https://good.org", "d")], "page string, target string")
    found = rows.select("page", "target", resolved(F.col("target"), F.col("page")).alias("full")).collect()
    assert [r.full for r in found] == [urljoin(r.page, r.target) for r in found]

    refresh = '<base href="//bad.net/fr/"><meta http-equiv="refresh" content="0; url=1">'
    pages = spark.createDataFrame(
        [
            (1, "https://good.org/x", '<link rel="canonical" href="/fr/1">'), (2, "https://good.org/y", refresh),
            (3, "https://good.org/z", '<link rel="canonical" href="mailto:someone">'),
        ],
        "page_id long, url string, html string",
    )
    rules = [Rule("block", "good.org", "/fr/"), Rule("block", "bad.net", "/fr/")]
    assert {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()} == {1: "block", 2: "block", 3: "allow"}


def test_licences_come_from_the_nearest_directory(spark):
    notice = "Some words.\n# Licensed under the Apache License, Version 2.0.\nMore words."
    rows = [
        (1, "p/LICENSE", "Released under the MIT License."), (2, "p/a/b/x.txt", "words"), (3, "p/a/COPYING", notice),
        (4, "p/y.txt", notice), (5, "p/y/z.txt", None), (6, "q/x.txt", "the license plate of a car"), (7, None, "words"),
    ]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = {r.doc_id: (r.licence, r.origin) for r in file_licences(files, default_templates(spark)).collect()}
    assert found == {
        1: ("MIT", "notice"), 2: ("Apache-2.0", "directory"), 3: ("Apache-2.0", "notice"), 4: ("Apache-2.0", "notice"),
        5: ("MIT", "directory"), 6: (None, None), 7: (None, None),
    }


def test_wrapped_notices_are_compared_whole(spark):
    header = """/*
 * Copyright (C) 2020 Some Body
 *
 * This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {}General Public License
 * as published by the Free Software Foundation; either version {}
 * of the License, or (at your option) any later version.
 */
int main;"""
    texts = {
        "GPL-2.0": header.format("program", "", "2"), "GPL-3.0": header.format("program", "", "3"),
        "LGPL-2.1": header.format("library", "Lesser ", "2.1"), "AGPL-3.0": header.format("program", "Affero ", "3"),
        "LGPL-3.0": "# Licensed under the GNU Lesser\r\n# General Public License, version 3\r\n#\r\nimport this",
        "MIT": "Some words\nReleased under the MIT License\nmore words",
    }
    rows = [(i, name, text) for i, (name, text) in enumerate(texts.items())]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = {r.path: r.licence for r in file_licences(files, default_templates(spark)).collect()}
    assert found == {name: name for name in texts}
