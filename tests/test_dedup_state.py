"""The dedup state's verdicts and its calls to the state store, on made-up rows."""

import random

import pandas as pd

from stocktally.streaming.dedup_state import _BUCKET, _KEY, _TIME, _Judge

HOUR = 3_600_000_000


class CountedState:
    """A stand-in for Spark's state variables that counts calls."""

    def __init__(self):
        self.entries, self.value, self.calls = {}, None, 0

    def getMapState(self, *schema):
        return self

    def getValueState(self, *schema):
        return Clock()

    def iterator(self):
        self.calls += 1
        return iter(list(self.entries.items()))

    def getValue(self, key):
        self.calls += 1
        return self.entries.get(key)

    def containsKey(self, key):
        self.calls += 1
        return key in self.entries

    def updateValue(self, key, value):
        self.calls += 1
        self.entries[key] = value

    def removeKey(self, key):
        self.calls += 1
        del self.entries[key]


class Clock:
    value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def judge_batches(batches, state):
    judge = _Judge(10 * HOUR, 6 * HOUR, True, ["seq"])
    judge.init(state)
    verdicts = {}
    for rows in batches:
        frame = pd.DataFrame(rows, columns=["seq", _KEY, _TIME]).assign(**{_BUCKET: 0})
        for out in judge.handleInputRows((0,), iter([frame]), None):
            verdicts.update(zip(out["seq"], out["verdict"]))
    return verdicts


def test_verdicts_equal_a_fold_over_all_rows():
    rng = random.Random(7)
    times = sorted(rng.randrange(100 * HOUR) for _ in range(3000))
    rows = [(seq, f"t{rng.randrange(200)}", time) for seq, time in enumerate(times)]
    last, expected = {}, {}
    for seq, name, time in rows:
        kept = name not in last or time - last[name] >= 10 * HOUR
        expected[seq] = "kept" if kept else "duplicate"
        if kept:
            last[name] = time
    state = CountedState()
    assert judge_batches([rows[i : i + 170] for i in range(0, 3000, 170)], state) == expected
    # What no coming message can meet is dropped.
    assert sum(len(names) for names, _ in state.entries.values()) < 600


def test_calls_to_the_state_do_not_grow_with_the_keys():
    state = CountedState()
    judge_batches([[(seq, f"t{seq}", seq * 1000) for seq in range(5000)]], state)
    assert state.calls < 10


def test_calls_to_the_state_do_not_grow_with_the_time_that_a_batch_spans():
    state = CountedState()
    judge_batches([[(seq, f"t{seq}", (day * 1000 + seq) * HOUR // 10) for seq in range(1000)] for day in range(3)], state)
    assert state.calls < 75
