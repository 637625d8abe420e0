"""Transaction dedup on a message stream.

``judge_stream`` is exact for messages in arrival order, whatever the batch
boundaries: Spark's state store holds when each key was last kept, and each
micro-batch's rows meet it in ``(arrival_ts, seq)`` order.  Messages that come
behind newer ones are judged against the same times, and every row comes out
with a verdict: none vanishes.  The state can start from what a batch run kept.

``stream_dedup_watermark`` is Spark's built-in
``dropDuplicatesWithinWatermark``: its state is cheaper, and it guarantees only
that kept rows of a key are at least the horizon apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from stocktally.settings import checkpoint_root

# Names that pandas keeps as they are: no underscore in front.
_KEY = "dedup_key"
_BUCKET = "dedup_bucket"
_TIME = "dedup_us"

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which writes only the keys that a batch changed."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def _seconds(d: timedelta) -> str:
    return f"{int(d.total_seconds())} seconds"


class _Judge(StatefulProcessor):
    """Decides the rows of one group of keys.

    The keys kept within one slice of arrival time, a quarter of the horizon, share
    an entry with the times at which they were kept.  A batch reads its group's
    entries at once and writes only the slices in which it kept something.  A slice
    is dropped once no message that is still allowed can lie within a horizon of it,
    and what is already that old at the end of its own batch is never written.
    """

    def __init__(self, h_us: int, late_us: int, set_aside: bool, columns: list[str]):
        self.h_us, self.late_us, self.set_aside, self.columns = h_us, late_us, set_aside, columns
        self.slice_us = max(h_us // 4, 1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getMapState("kept_in_slice", "slice long", "names array<string>, times array<long>")
        self.clock = handle.getValueState("clock", "newest long")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self._store({}, zip(initialState[_KEY].tolist(), initialState[_TIME].tolist()))
        self.clock.update((int(initialState[_TIME].max()),))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(rows), ignore_index=True)
        judged = rows.loc[rows[_KEY].notna(), [_TIME, "seq", _KEY]].sort_values([_TIME, "seq"])
        verdicts = pd.Series(None, rows.index, dtype=object)
        if len(judged):
            newest = self.clock.get()[0] if self.clock.exists() else None
            verdicts[judged.index] = self._judge(judged[_KEY].tolist(), judged[_TIME].tolist(), newest)
        yield rows[self.columns].assign(verdict=verdicts)

    def _judge(self, names: list[str], times: list[int], newest: int | None) -> list[str]:
        """Verdicts of rows in order of time."""
        now = max(times[-1], newest or 0)
        slices = {start: entry for (start,), entry in self.kept.iterator()}
        known: dict[str, list[int]] = {}
        for held_names, held_times in slices.values():
            for name, time in zip(held_names, held_times):
                known.setdefault(name, []).append(time)
        verdicts, kept = [], []
        for name, time in zip(names, times):
            earlier = known.setdefault(name, [])
            if self.set_aside and newest is not None and time < newest - self.late_us:
                verdicts.append("too_late")
            elif any(abs(time - t) < self.h_us for t in reversed(earlier)):
                verdicts.append("duplicate")
            else:
                verdicts.append("kept")
                earlier.append(time)
                kept.append((name, time))
        for start, (_, held_times) in slices.items():
            if not self._held(max(held_times), now):
                self.kept.removeKey((start,))
        self._store(slices, ((name, time) for name, time in kept if self._held(time, now)))
        self.clock.update((now,))
        return verdicts

    def _store(self, slices: dict, kept: Iterable[tuple[str, int]]) -> None:
        """Add kept rows to the entries of their slices."""
        changed: dict[int, tuple[list[str], list[int]]] = {}
        for name, time in kept:
            start = time // self.slice_us
            if start not in changed:
                held_names, held_times = slices.get(start, ((), ()))
                changed[start] = (list(held_names), list(held_times))
            changed[start][0].append(name)
            changed[start][1].append(time)
        for start, entry in changed.items():
            self.kept.updateValue((start,), entry)

    def _held(self, time: int, now: int) -> bool:
        """Whether a message that is still allowed can lie within a horizon of ``time``."""
        return time + self.h_us > now - self.late_us

    def close(self) -> None:
        pass


def key_text(keys: tuple[str, ...] | list[str]) -> Column:
    """The key columns as one text."""
    return F.to_json(F.array(*[F.col(c) for c in keys])) if len(keys) > 1 else F.col(keys[0])


def _with_buckets(movements: DataFrame, key: Column, buckets: int, spread: Column | None = None) -> DataFrame:
    """Rows without a key are dealt out by ``spread``."""
    dealt = F.coalesce(F.xxhash64(_KEY), spread) if spread is not None else F.xxhash64(_KEY)
    return (
        movements.withColumn(_TIME, F.unix_micros("arrival_ts"))
        .withColumn(_KEY, key)
        .withColumn(_BUCKET, F.pmod(dealt, F.lit(buckets)))
    )


def judge_stream(
    rows: DataFrame,
    keys: tuple[str, ...] | list[str] = ("transaction_id",),
    horizon: timedelta = timedelta(hours=10),
    allowed_lateness: timedelta = timedelta(hours=6),
    state_buckets: int = 256,
    judged: Column | None = None,
    set_aside_late: bool = True,
    already_kept: DataFrame | None = None,
) -> DataFrame:
    """Every row of a stream with a ``verdict``: ``kept``, ``duplicate`` or ``too_late``.

    Rows for which ``judged`` is false pass with a null verdict and use up no
    key.  ``too_late`` rows lie further behind the newest arrival of their group
    than allowed, so that some times they would have to be compared with are
    gone; without ``set_aside_late`` they are compared with those still held.

    ``already_kept`` (the key columns and ``arrival_ts``) is what an earlier run
    kept; it is read once, when the stream starts without a checkpoint.  Start
    the stream within ``keyed_state``.  Keys are hashed into ``state_buckets``
    groups; one Python call handles a group's rows of a batch.
    """
    key = key_text(keys) if judged is None else F.when(judged, key_text(keys))
    h_us, late_us = (int(d.total_seconds() * 1_000_000) for d in (horizon, allowed_lateness))
    if already_kept is not None:
        already_kept = _with_buckets(already_kept, key_text(keys), state_buckets)
        # Times that no coming message can be compared with need not be handed over.
        newest = already_kept.agg(F.max(_TIME)).scalar()
        already_kept = already_kept.where(F.col(_TIME) + h_us > newest - late_us)
        # The stream's tasks carry this plan along, so it must not name files.
        checkpoint_root(rows.sparkSession)
        already_kept = already_kept.select(_BUCKET, _KEY, _TIME).checkpoint().groupBy(_BUCKET)
    # The key of a row that is not judged stays null, whatever its hash is.
    bucketed = _with_buckets(rows, key, state_buckets, spread=F.xxhash64("seq"))
    return bucketed.groupBy(_BUCKET).transformWithStateInPandas(
        _Judge(h_us, late_us, set_aside_late, list(rows.columns)),
        T.StructType([*rows.schema.fields, T.StructField("verdict", T.StringType())]),
        "Append",
        "None",
        already_kept,
    )


def stream_dedup(
    movements: DataFrame,
    keys: tuple[str, ...] | list[str] = ("transaction_id",),
    horizon: timedelta = timedelta(hours=10),
    allowed_lateness: timedelta = timedelta(hours=6),
    state_buckets: int = 256,
) -> DataFrame:
    """Fixed-horizon dedup of a stream of movements: duplicates and late rows are left out."""
    judged = judge_stream(movements, keys, horizon, allowed_lateness, state_buckets)
    return judged.where("verdict = 'kept'").drop("verdict")


def stream_dedup_watermark(
    movements: DataFrame,
    keys: tuple[str, ...] | list[str] = ("transaction_id",),
    horizon: timedelta = timedelta(hours=10),
    buckets: int = 256,
) -> DataFrame:
    """At-least-horizon dedup with Spark's built-in watermark dedup.

    The built-in keeps whichever row of a key it meets first, so each batch is
    first cut down to the earliest row of each key.
    """
    columns = list(movements.columns)

    def earliest(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values([_TIME, "seq"]).drop_duplicates(_KEY)[columns]

    first = _with_buckets(movements, key_text(keys), buckets).groupBy(_BUCKET).applyInPandas(earliest, movements.schema)
    return first.withWatermark("arrival_ts", _seconds(horizon)).dropDuplicatesWithinWatermark(list(keys))
