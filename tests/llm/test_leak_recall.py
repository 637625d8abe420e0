"""Leak search against the weighted similarity of every window, computed by brute force."""

import random
from collections import Counter

from stocktally.llm.decontaminate import SIMILARITY, benchmark_leaks


def _shingles(words):
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]


def _best(words, item):
    """Highest weighted similarity of a window as long as the item."""
    parts, own = _shingles(words), _shingles(item)
    best = 0.0
    for i in range(len(parts)):
        window = parts[i : i + len(own)]
        shared = (Counter(window) & Counter(own)).total()
        best = max(best, shared / (len(window) + len(own) - shared))
    return best


def test_recall_over_changed_items(spark):
    """Made-up items that share an opening, put into documents with words changed, added and left out."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    opening = draw.choices(words, k=12)
    items = {i: opening + draw.choices(words, k=draw.randint(20, 90)) for i in range(30)}
    docs = {}
    for doc_id in range(240):
        held = list(items[doc_id % 30])
        for _ in range(doc_id % 4):
            place = draw.randrange(len(held))
            held[place : place + draw.randint(0, 1)] = draw.choices(words, k=draw.randint(0, 1))
        docs[doc_id] = draw.choices(words, k=draw.randint(0, 40)) + held + draw.choices(words, k=draw.randint(0, 40))
    tables = [
        spark.createDataFrame([(i, " ".join(text)) for i, text in rows.items()], f"{name} long, text string")
        for name, rows in (("doc_id", docs), ("item_id", items))
    ]
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks(*tables).collect()}
    every = {(d, i): _best(text, item) for d, text in docs.items() for i, item in items.items()}
    wanted = {pair for pair, similarity in every.items() if similarity >= SIMILARITY}
    assert set(found) <= wanted
    assert len(found) >= 0.99 * len(wanted) > 100
    assert all(found[pair] <= every[pair] + 1e-9 for pair in found)
