"""The whole document pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_documents_that_stay(spark, tmp_path):
    """Texts of made-up words; some insult, repeat another, or hold a benchmark item."""
    draw = random.Random(3)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 9))) for _ in range(2_000)]
    insults = ["grumblefish", "snortwhistle", "fumblewort"]

    def text(size=80):
        return " ".join(draw.choices(words, k=size))

    def toxic():
        return " ".join(word if draw.random() < 0.7 else draw.choice(insults) for word in draw.choices(words, k=80))

    item = text(40)
    clean = [(i, text()) for i in range(300)]
    rude = [(1_000 + i, toxic()) for i in range(150)]
    near = clean[7][1].split()
    near[40] = "changed"
    odd = [
        (2_000, clean[5][1].upper()),  # equal to document 5, with a larger id
        (2_001, " ".join(near)),  # close to document 7, which has the smaller id
        (2_002, f"{text(20)} {item} {text(20)}"),  # holds the benchmark item
        (2_003, text()), (2_004, None), (2_005, "two  words\n"),
    ]
    odd.append(odd[3])  # the same row again
    docs = spark.createDataFrame(clean + rude + odd, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 1_000)) for i, _ in clean + rude]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    wanted = dict(clean + odd)
    for gone in (5, 2_001, 2_002):
        del wanted[gone]
    assert sorted(r.doc_id for r in found) == sorted(wanted)
    assert {r.doc_id: r.text for r in found} == {i: text or "" for i, text in wanted.items()}
    assert all(r.n_tokens == len(r.ids) // 4 for r in found)
