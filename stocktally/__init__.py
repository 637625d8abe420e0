"""stocktally: change-data-capture messages to keyed stock counters on Spark.

The library turns a table or stream of change messages (JSON change events
captured from a retail stock database) into running net stock movement
counters per ``branch|company|sku`` key.  Every step is a DataFrame operator
that works on tables (backfills, audits, reports) and, where state is needed,
on Structured Streaming (the live counter job).

Subpackages:

* ``sources``   -- declared-schema readers for messages, branch snapshots,
                   the counter store snapshot and lookup requests.
* ``functions`` -- column expressions: envelope schema, JSON text rules,
                   64-bit integer checks, key splitting.
* ``operators`` -- parse/reject/project/filter, transaction dedup,
                   dimension cleaning and refresh, routing, counters.
* ``plans``     -- composed batch jobs (backfill, ledger, store merge) and
                   the reports built on them.
* ``streaming`` -- the streaming counter job, stateful dedup, the
                   idempotent counter sink and the raw archive.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run inside tasks (grouped pandas
# folds, streaming state functions) are shipped by value, so executors need
# no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
