"""The manifest of a table against one built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stocktally.llm.manifest import prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, id string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def levels_of(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest(nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        levels.append(nodes)
    return levels


def way_up(levels, place):
    for level in levels[:-1]:
        run, k = level[place // 8 * 8 :][:8], place % 8
        yield run[:k], run[k + 1 :]
        place //= 8


def expected(rows, changed):
    """``rows``: doc_id, source, lang, n_chars, text; ``changed``: texts as they read now."""
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels_of([leaf((r[0], r[1], r[2], r[3], r[4])) for r in groups[g]]) for g in names}
    top = levels_of([trees[g][-1][0] for g in names])
    out = {}
    for k, group in enumerate(names):
        for i, row in enumerate(groups[group]):
            way = [*way_up(trees[group], i), *way_up(top, k)]
            folded = leaf((*row[:4], changed.get(row[0], row[4])))
            for before, after in way:
                folded = digest([*before, folded, *after])
            siblings = "".join(d for before, after in way for d in before + after)
            root = top[-1][0]
            out[row[0]] = (trees[group][0][i], trees[group][-1][0], root, siblings, folded, folded == root)
    return out


def table(spark, rows):
    # The last columns clash with names that the operator uses itself.
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {"en": 9}, {"en": 64, None: 1}, {"en": 130, "de": 8, "é": 1, None: 17}, {f"l{i}": i for i in range(1, 12)}],
)
def test_proofs_equal_plain_python(spark, sizes):
    rows, doc_id = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            doc_id += 1
            text = (None, "", "Ünïcode TEXT", f"Text {doc_id}", "A" * 5000)[doc_id % 5]
            rows.append((doc_id * 7 % 1009, None if doc_id % 4 == 0 else "web", lang, doc_id, text))
    changed = {r[0]: "tampered" for r in rows if r[0] % 3 == 0}
    now = F.when(F.col("doc_id") % 3 == 0, F.lit("tampered")).otherwise(F.col("text"))
    got = {r[0]: tuple(r)[1:] for r in prove_rows(table(spark, rows), {"text": now}).collect()}
    assert got == expected(rows, changed)
    assert {doc_id for doc_id, proof in got.items() if not proof[-1]} == set(changed)


def test_repeated_rows_and_null_ids_each_have_a_leaf(spark):
    rows = [(1, "a", "en", 1, "t")] * 3 + [(None, None, None, None, None)] * 2
    proofs = prove_rows(table(spark, rows)).collect()
    assert len(proofs) == 5 and all(p.verified for p in proofs)


def test_an_empty_table_has_no_proofs(spark):
    assert prove_rows(table(spark, [])).collect() == []
