"""Suffix sorting and the removal of repeated passages against plain Python."""

import random

import numpy as np
import pytest

from stocktally.llm import suffixes
from stocktally.llm.repeats import remove_repeats


@pytest.mark.parametrize("few, memory", [(4096, 10**9), (1, 50)])
def test_suffix_order_equals_sorted_suffixes(monkeypatch, few, memory):
    monkeypatch.setattr(suffixes, "FEW_SYMBOLS", few)
    monkeypatch.setattr(suffixes, "MEMORY_ITEMS", memory)
    rnd = random.Random(few)
    texts = [[b"a" * 300, b"ab" * 200, b"\0" * 60, b"\xff" * 60]]
    for _ in range(60):
        letters = rnd.choice([b"a", b"ab", b"abcde", bytes(range(256))])
        texts.append([bytes(rnd.choices(letters, k=rnd.randrange(1, 70))) for _ in range(rnd.randrange(1, 12))])
    for pieces in texts:
        text = np.concatenate([np.append(np.frombuffer(p, np.uint8).astype(np.uint16) + 1, 0) for p in pieces])
        order, symbols = suffixes.suffix_order(text, 50).tolist(), text.tolist()
        starts = [symbols[i : i + 50] for i in order]
        assert sorted(order) == list(range(len(text))) and starts == sorted(starts)


def removed_runs(docs):
    """Runs covered by a 50-byte string of a document with a smaller id."""
    rank = {i: (i is not None, i) for i, _ in docs}
    holders = {}
    for doc_id, text in docs:
        for at in range(len(text) - 49):
            holders.setdefault(text[at : at + 50], []).append(rank[doc_id])
    out = []
    for doc_id, text in docs:
        gone = [False] * (len(text) + 1)
        for at in range(len(text) - 49):
            if min(holders[text[at : at + 50]]) < rank[doc_id]:
                gone[at : at + 50] = [True] * 50
        edges = [i for i in range(len(text) + 1) if gone[i] != (i > 0 and gone[i - 1])]
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), list(zip(edges[::2], edges[1::2])), kept))
    return out


def made_up_texts(rnd):
    """Texts built from shared passages, runs of one letter and copies."""
    shared = ["".join(rnd.choices("abcdefgh é", k=n)) for n in (49, 50, 51, 120, 700)] + ["x" * 90, "xy" * 60]
    texts = [None, "", "short", "x" * 1000, "é" * 40]
    for _ in range(45):
        parts = [rnd.choice([*shared, "".join(rnd.choices("abcdefgh ", k=rnd.randrange(80)))]) for _ in range(4)]
        texts.append("".join(parts))
    return texts + texts[5:15]


@pytest.mark.parametrize("block_bytes", [8_000_000, 2_000])
def test_removed_passages_equal_brute_force(spark, block_bytes):
    rnd = random.Random(block_bytes)
    texts = made_up_texts(rnd)
    if block_bytes > 2_000:  # texts that are hashed in several goes
        long = "".join(rnd.choices("abcdefgh ", k=300_000))
        texts += [long, "elsewhere " + long[:200_000] + "changed" + long[200_000:]]
    rows = [(None if i == 7 else i * 37 % 101, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    got = [
        (r.doc_id, r.n_bytes, [(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in remove_repeats(docs, block_bytes=block_bytes).collect()
    ]
    expected = removed_runs([(i, (t or "").encode()) for i, t, _ in rows])
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_rows_with_one_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 30)] * 3 + [(2, "word " * 30)], "doc_id long, text string")
    assert sorted((r.doc_id, len(r.kept)) for r in remove_repeats(docs).collect()) == [(1, 150)] * 3 + [(2, 0)]
    assert remove_repeats(docs.limit(0)).collect() == []
