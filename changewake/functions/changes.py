"""Expressions for interpreting the CDC metadata on change records."""

from __future__ import annotations

from changewake.functions.text import is_in
from changewake.schemas import Feed

# Maps CDC operation codes to the names stored in the warehouse.
OPERATIONS = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "SNAPSHOT"}

# Version by commit time, not arrival time, so a redelivered change never overwrites a newer one.
USER_VERSION = "coalesce(__source_ts_ms, __ts_ms, 0)"

# Events without an ID fall back to partition and offset, which is deterministic across reruns.
EVENT_ID = "coalesce(event_id, _id, concat('position-', partition_id, '-', log_offset))"


def operation_name(op_expr: str) -> str:
    """Map an operation code to its name, or ``UNKNOWN`` if it is not recognised."""
    cases = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in OPERATIONS.items()
    )
    return f"CASE {op_expr} {cases} ELSE 'UNKNOWN' END"


def is_delete(feed: Feed) -> str:
    """Check whether ``__op`` or ``__deleted`` indicates a delete. Never evaluates to null."""
    return f"coalesce(__op = 'd' OR {is_in('__deleted', feed.delete_marks)}, false)"
