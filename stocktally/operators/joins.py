"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(side: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction.

    Used only for frames whose row count cannot grow with the data, such as
    the list of dimension reads (one per refresh period) or a one-row
    aggregate.  Dimension tables themselves are not hinted: Spark compares
    their estimated size with ``spark.sql.autoBroadcastJoinThreshold`` and
    plans a shuffle join beyond it, and adaptive execution re-checks the
    actual size at run time.
    """
    return F.broadcast(side)
