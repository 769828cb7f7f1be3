"""Source schema and constraint checks that report violations without dropping rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.functions.json_text import has_type, parse_object, unwrap_date
from changewake.functions.text import is_in
from changewake.layers.silver import get_latest_user_changes, filter_live_event_changes
from changewake.operators.shaping import with_column_evaluated_once
from changewake.schemas import EVENT_BODY_SCHEMA, EVENT_TYPES, MAX_TEXT_LENGTH


def validate_events(documents: DataFrame) -> DataFrame:
    """Validate each source document against the collection's schema.

    ``violations`` lists codes such as ``user_id:missing``, ``user_id:type`` and
    ``event_type:enum``. If a document is not a JSON object, all required fields count as missing.
    """
    type_checks = {
        "event_id": has_type("doc.event_id", "STRING"),
        "user_id": has_type("doc.user_id", "BIGINT"),
        "event_type": has_type("doc.event_type", "STRING"),
        "event_timestamp": has_type(unwrap_date("doc.event_timestamp"), "BIGINT"),
        "metadata": has_type("doc.metadata", "OBJECT"),
    }
    violation_exprs = {
        f"{name}:missing": f"doc.{name} IS NULL" for name in EVENT_BODY_SCHEMA
    }
    for name, type_check in type_checks.items():
        violation_exprs[f"{name}:type"] = (
            f"doc.{name} IS NOT NULL AND {type_check} IS NOT TRUE"
        )
    is_allowed = is_in("try_cast(doc.event_type AS string)", EVENT_TYPES)
    violation_exprs["event_type:enum"] = (
        f"{type_checks['event_type']} AND NOT {is_allowed}"
    )

    codes = ", ".join(
        f"if({expr}, '{code}', NULL)" for code, expr in sorted(violation_exprs.items())
    )
    parsed = parse_object("doc_json", dict.fromkeys(type_checks, "variant"))
    return (
        with_column_evaluated_once(documents, "doc", parsed)
        .selectExpr("doc_id", f"concat_ws(',', {codes}) AS violations")
        .selectExpr("doc_id", "violations = '' AS is_valid", "violations")
    )


def check_constraints(
    df: DataFrame,
    key: str,
    unique: Sequence[str] = (),
    not_null: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per violated constraint and offending value, in a single pass over ``df``.

    ``offender`` is the duplicate value for unique constraints, and the row's ``key`` otherwise.
    """
    checks = [(f"{name}_unique", name, 1) for name in unique]
    checks += [
        (f"{name}_required", f"if({name} IS NULL, {key}, NULL)", 0) for name in not_null
    ]
    checks += [
        (f"{name}_length", f"if(char_length({name}) > {limit}, {key}, NULL)", 0)
        for name, limit in (max_length or {}).items()
    ]
    stack_args = ", ".join(
        f"'{rule}', cast({expr} AS string), {max_count}"
        for rule, expr, max_count in checks
    )
    return (
        df.selectExpr(
            f"stack({len(checks)}, {stack_args}) AS (rule_name, offender, allowed)"
        )
        .filter("offender IS NOT NULL")
        .groupBy("rule_name", "offender", "allowed")
        .agg(F.expr("count(*) AS row_count"))
        .filter("row_count > allowed")
        .drop("allowed")
    )


def find_constraint_violations(
    user_changes: DataFrame, event_changes: DataFrame
) -> DataFrame:
    """Find violations of source constraints in the replicated users and events."""
    users = get_latest_user_changes(user_changes, ["full_name", "email"]).filter(
        "is_deleted = 0"
    )
    user_violations = check_constraints(
        users,
        key="user_id",
        unique=["email"],
        not_null=["full_name", "email"],
        max_length={"full_name": MAX_TEXT_LENGTH, "email": MAX_TEXT_LENGTH},
    )
    events = filter_live_event_changes(event_changes)
    return user_violations.union(
        check_constraints(events, key="_id", unique=["event_id"])
    )
