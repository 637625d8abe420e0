"""Results against plain Python, exact round trips and held-out rows."""

import os
import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocktally.llm import queries, toxicity
from stocktally.llm.bpe import encode_and_decode, read_ranks
from stocktally.llm.components import connected_components
from stocktally.llm.decontaminate import benchmark_leaks
from stocktally.llm.near_dedup import NearSettings, near_duplicates
from stocktally.llm.personal_data import KINDS, passes_luhn, pattern_spans
from stocktally.llm.pieces import PATTERN
from stocktally.llm.token_store import HuffmanCode, code_lengths, store_documents
from stocktally.settings import scratch_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    """Smallest id that each text reaches over pairs with a similarity of 0.75."""
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("block", [128, 8])
def test_near_duplicates_match_brute_force(spark, block):
    """Made-up families whose members drift apart; small blocks split each family."""
    draw = random.Random(4)
    rows = []
    for family in range(4):
        text = [f"w{draw.randrange(500)}" for _ in range(120)]
        for _ in range(40):
            copy = list(text)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = f"v{draw.randrange(500)}"
            rows.append((len(rows), " ".join(copy)))
            text = copy if draw.random() < 0.2 else text
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = near_duplicates(docs, settings=NearSettings(block=block, hubs=2)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_exact_duplicates_match_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    with duckdb.connect() as database:
        database.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        wanted = set(database.sql(queries.EXACT_DUPLICATES_SQL).fetchall())
    assert {tuple(r) for r in queries.exact_duplicate_groups(spark, folder).collect()} == wanted


def test_encoders_match_their_libraries(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    texts = ["a  b", " a b ", "x\n  y", "don't  stop\t now", "1 2 3", "  a \x1c b", "a \n", "  ", "ʼn 漢 字"]
    docs = docs.union(spark.createDataFrame([(-i - 1, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    ranks = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    coded = {r.doc_id: (bytes(r.ids), bytes(r.decoded)) for r in encode_and_decode(docs, ranks).collect()}
    assert coded == {i: (np.array(plain.encode_ordinary(t), "<u4").tobytes(), t.encode()) for i, t in rows}

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    wanted, start = {}, 0
    for doc_id, text in rows:
        ids = [*whole.encode(text, add_special_tokens=False).ids, 2]
        wanted[doc_id] = (start, np.array(ids, "<u4").tobytes())
        start += len(ids)
    stored = store_documents(docs, path, scratch_path(spark, "store")).collect()
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in stored} == wanted


def _best_cost(counts, limit):
    """Cost of the best length-limited code, by trying all sorted lengths."""
    counts = sorted(counts, reverse=True)

    def best(i, length, room):
        if i == len(counts):
            return 0
        options = [
            counts[i] * n + best(i + 1, n, room - 2 ** (limit - n))
            for n in range(length, limit + 1) if room >= 2 ** (limit - n)
        ]
        return min(options, default=float("inf"))

    return best(0, 1, 2**limit)


def test_code_is_optimal_and_decodes():
    draw = np.random.default_rng(3)
    for limit in (3, 4):
        for _ in range(20):
            counts = draw.integers(1, 200, draw.integers(2, 8))
            assert (code_lengths(counts, limit) * counts).sum() == _best_cost(counts.tolist(), limit)
    ids = np.minimum(draw.zipf(1.2, 20_000), 60_000).astype(np.uint32)
    used, counts = np.unique(ids, return_counts=True)
    code = HuffmanCode(used, code_lengths(counts))
    payload, checkpoints = code.encode(ids)
    assert (code.decode(payload, checkpoints, len(ids)) == ids).all()


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_patterns_match_plain_expressions():
    draw = random.Random(8)
    for _ in range(20_000):
        text = "".join(draw.choice("a1@@..+ -_2()5\n9é%") for _ in range(draw.randint(1, 40)))
        wanted = []
        for kind, pattern in PATTERNS.items():
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                if (
                    kind == "email"
                    or kind == "ip" and max(map(int, match[0].split("."))) <= 255
                    or kind == "card" and 12 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15
                ):
                    wanted.append((*match.span(), kind))
        assert pattern_spans(text) == sorted(wanted, key=lambda s: (s[0], KINDS.index(s[2])))
    assert passes_luhn("4539578763621486") and not passes_luhn("4539578763621487")


def test_leaks_match_shared_shingles(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet")
    sets = {r.item_id: shingles(r.text) for r in items.collect()}
    wanted = set()
    for row in docs.select("doc_id", "text").collect():
        held = defaultdict(int)
        own = shingles(row.text)
        for item, parts in sets.items():
            held[item] = len(parts & own)
        wanted |= {(row.doc_id, item) for item, n in held.items() if n >= 0.86 * len(sets[item])}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()} == wanted and wanted


def test_toxicity_compares_every_group_of_words():
    """Texts of made-up words, with a telling one at any place, against compressing each group by itself."""
    draw = random.Random(6)
    usual = ["".join(draw.choices("aeinrst", k=draw.randint(1, 9))) for _ in range(300)]
    ordinary = " ".join(usual).encode()
    toxic = b" grumblefish snortwhistle inrest " + ordinary
    plain, loaded = toxicity._sizer(ordinary), toxicity._sizer(toxic)
    for size in [0, 1, 7, 8, 9, *range(10, 100)]:
        words = draw.choices(usual, k=size)
        words[size // 2 : size // 2 + 1] = [draw.choice(["grumblefish", "snortwhistle", "inrest", "fish"])]
        groups = [f" {' '.join(words[j : j + 8])} ".encode() for j in range(max(1, len(words) - 7))]
        saved = [plain(group) - loaded(group) for group in groups]
        text = ", ".join(words)
        windows = [text[i : i + 128].encode() for i in range(0, len(text), 128)]
        whole = [plain(window) - loaded(window) for window in windows]
        assert toxicity.gains(text, ordinary, toxic) == [
            max(0, *saved), max(whole), sum(whole) / len(whole), sum(s >= 3 for s in saved) / len(whole),
            np.log(len(whole)),
        ]


def test_models_on_held_out_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, folder).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    judged = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    rates = {r.toxic: r[1] for r in judged.groupBy("toxic").agg(F.avg("predicted")).collect()}
    assert rates[1] > 0.7 and rates[0] < 0.04
