"""The span model's search and training against enumeration of all splits."""

from itertools import product

import numpy as np

from stocktally.llm import personal_data as pd

# Made-up texts; nobody's data.
TEXTS = [
    "reach me at nobody@example.com or +1 (555) 010-0000 today",
    "login with password=s3cr3tPass99x now",
    "the 12 boxes weigh 7 kg",
    "plain words only",
]


def splits(text, tokens):
    """Every split of a region into segments with labels."""
    segments = pd._segments(text, tokens)

    def before(j):
        if not j:
            yield []
        for i, kinds in segments[j] if j else []:
            for head, label in product(list(before(i)), kinds):
                yield [*head, (i, j, label)]

    return list(before(len(tokens)))


def score(field, text, tokens, split):
    total, earlier = 0.0, 0
    for i, j, label in split:
        total += field.follows[earlier][label]
        total += sum(field.weights[f][label] for f in pd._span_features(text, tokens, i, j) if f in field.weights)
        earlier = label
    return total


def test_search_finds_the_best_of_all_splits():
    field = pd.train_field(TEXTS, steps=10)
    for text in TEXTS:
        for tokens in pd._regions(text):
            tokens = tokens[:6]
            best = max(score(field, text, tokens, s) for s in splits(text, tokens))
            assert np.isclose(score(field, text, tokens, field.best(text, tokens)), best)


def test_slope_equals_the_expectation_over_all_splits():
    examples = []
    for text in TEXTS:
        for tokens in pd._regions(text):
            examples.append((text, tokens[:6], pd._known_split(text, tokens[:6], pd.pattern_spans(text))))
    lattices = pd._Lattices(examples)
    rng = np.random.default_rng(1)
    weights, follows = rng.normal(size=(len(lattices.names), 6)), rng.normal(size=(6, 6))
    field = pd.SpanField({name: weights[i].tolist() for name, i in lattices.names.items()}, follows.tolist())
    expected = [np.zeros_like(weights), np.zeros_like(follows)]

    def add(text, tokens, split, share):
        earlier = 0
        for i, j, label in split:
            for feature in pd._span_features(text, tokens, i, j):
                expected[0][lattices.names[feature], label] += share
            expected[1][earlier, label] += share
            earlier = label

    for text, tokens, known in examples:
        every = splits(text, tokens)
        scores = np.array([score(field, text, tokens, s) for s in every])
        shares = np.exp(scores - scores.max())
        for split, share in zip(every, shares / shares.sum()):
            add(text, tokens, split, -share)
        add(text, tokens, known, 1.0)
    for found, wanted in zip(lattices.gradient(weights, follows), expected):
        assert np.allclose(found, wanted, atol=1e-8)


def test_credentials_of_letters_alone_are_found():
    texts = [f"sign in with password=Xy{n}secretWord{n * 7} at once" for n in range(10, 40)] + TEXTS
    field = pd.train_field(texts)
    text = "sign in with password=correcthorse at once"
    assert field.spans(text) == [(22, 34, "secret")]
    assert field.spans("sign in with many words at once") == []
