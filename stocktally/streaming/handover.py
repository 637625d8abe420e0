"""Start the counters from archived messages, then go on with the live stream.

The archive is counted as one batch of the store, together with the rows that
its dedup kept.  The live job's dedup starts from these, so a live movement that
repeats an archived one is still a duplicate.  Messages that both sources hold
are left to the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stocktally.plans.backfill import LEDGER_COLUMNS, CounterRun
from stocktally.plans.reports import key_deltas
from stocktally.settings import DEFAULT, CounterSettings
from stocktally.streaming.counter_job import CounterStreamJob
from stocktally.streaming.sink import KEPT_FIELDS, CounterStore

ARCHIVE_RUN = "archive"


def count_archive(
    archive: DataFrame, snapshots: DataFrame, store: CounterStore, settings: CounterSettings = DEFAULT
) -> None:
    """Count all archived messages into the store, once; a second call changes nothing."""
    if store.is_committed(ARCHIVE_RUN, 0):
        return
    run = CounterRun(archive, snapshots, settings)
    run.stage_matched()
    store.apply_batch(
        ARCHIVE_RUN, 0, key_deltas(run.ledger), run.rejects, run.ledger.select(*LEDGER_COLUMNS),
        kept=run.matched.select(*KEPT_FIELDS),
    )


def live_job_after_archive(
    archive: DataFrame, live: DataFrame, snapshots: DataFrame, store: CounterStore, checkpoint: str,
    settings: CounterSettings = DEFAULT, **options,
) -> CounterStreamJob:
    """The live job that goes on where the archive ends.

    ``archive`` is a table of messages, complete up to its last arrival; ``live``
    is any stream of messages in arrival order that begins no later than that.
    ``options`` go to ``CounterStreamJob``.  After a stop, call it again with the
    same store and checkpoint.
    """
    count_archive(archive, snapshots, store, settings)
    # The sources share few messages, yet an archive of any size is searched for them.
    unseen = live.join(archive.select("seq"), "seq", "left_anti").select(*live.columns)
    return CounterStreamJob(
        live.sparkSession, unseen, lambda: snapshots, store, checkpoint, settings,
        already_kept=store.committed_table("kept"), **options,
    )
