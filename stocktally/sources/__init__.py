"""Declared-schema readers for the job's inputs."""

from stocktally.sources.tables import (
    BRANCH_SNAPSHOT_SCHEMA,
    COUNTER_SNAPSHOT_SCHEMA,
    LOOKUP_REQUEST_SCHEMA,
    MESSAGE_SCHEMA,
    read_branch_snapshots,
    read_counter_snapshot,
    read_lookup_requests,
    read_messages,
    stream_messages,
    table_path,
)
