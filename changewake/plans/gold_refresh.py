"""Jobs that recompute daily partitions of the gold activity table.

The jobs differ only in which days they select. Events are aggregated once for all selected days
and the partitions are replaced atomically, so readers never see a partial or missing day.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changewake.functions.times import Day, epoch_micros
from changewake.layers.bronze import add_audit_columns
from changewake.layers.gold import (
    get_latest_activity,
    daily_user_activity,
    join_latest_user,
)
from changewake.layers.silver import event_facts_on, user_versions
from changewake.operators.days import day_range, collect_distinct_days
from changewake.operators.shaping import union_by_name
from changewake.plans.maintenance import compact_gold_months
from changewake.quality.audits import RECOVERY_LOOKBACK_DAYS
from changewake.quality.reconciliation import profile_days, build_run_report
from changewake.schemas import ACTIVITY_SCHEMA
from changewake.session import checkpoint
from changewake.sources.inputs import create_empty_df
from changewake.sources.table import Commit, Table
from changewake.streaming.user_lookup import build_user_filter
from changewake.warehouse import Warehouse
from changewake.warehouse.tables import (
    ACTIVITY_STAGING,
    GOLD_RUN_REPORTS,
    GOLD_USER_ACTIVITY,
    KEPT_BY,
    SILVER_EVENTS,
    SILVER_USERS,
)

log = logging.getLogger(__name__)

_USER_COLUMNS = ("user_full_name", "user_email", "user_is_active")


class ValidationError(RuntimeError):
    """Raised when daily aggregates do not reconcile with their source events."""


@dataclass(frozen=True)
class GoldRefresh:
    """Recomputes activity in ``warehouse``. Every job returns a report with one row per day.

    ``read_events`` returns events for the given days, or for all days if passed ``None``.
    ``last_commits``, if available, maps each day to its last append time in epoch microseconds.
    """

    warehouse: Warehouse
    read_events: Callable[[Sequence[Day] | None], DataFrame]
    versions: DataFrame
    last_commits: Mapping[str, int] | None = None

    @classmethod
    def from_silver(cls, warehouse: Warehouse) -> GoldRefresh:
        """Build from a snapshot of the silver tables, isolated from concurrent streaming writes."""
        events_table = warehouse[SILVER_EVENTS]
        snapshot = events_table.latest_commit()
        last_commits = {day: snapshot.last_appends[day] for day in snapshot.loads}
        read_events = partial(events_table.read, as_of=snapshot)
        return cls(warehouse, read_events, warehouse[SILVER_USERS].read(), last_commits)

    @classmethod
    def from_changes(
        cls, warehouse: Warehouse, event_changes: DataFrame, user_changes: DataFrame
    ) -> GoldRefresh:
        """Build from decoded changes instead of warehouse tables."""
        return cls(
            warehouse,
            partial(event_facts_on, event_changes),
            user_versions(user_changes),
        )

    def daily_run(self, day: date | None = None) -> DataFrame:
        """Run the nightly refresh for one day, by default the previous UTC day."""
        day = day or datetime.now(UTC).date() - timedelta(days=1)
        return self.refresh([day], f"daily_{day}", compact_months=True)

    def backfill(self, first: date, last: date) -> DataFrame:
        """Backfill a date range, with the same result as running the nightly job for each day."""
        days = day_range(first, last)
        return self.refresh(days, f"backfill_{first}_{last}", compact_months=True)

    def recover(
        self, as_of: date, lookback_days: int = RECOVERY_LOOKBACK_DAYS
    ) -> DataFrame:
        """Recompute ``as_of`` and the preceding lookback window after an outage."""
        first = as_of - timedelta(days=lookback_days)
        return self.refresh(day_range(first, as_of), f"recovery_{first}_{as_of}")

    def catch_up(self, start: date, end: date, days_per_step: int = 31) -> DataFrame:
        """Compute only the days that no previous run has processed.

        Each step commits separately, so an interrupted run resumes with the remaining days. A
        step's days are recorded in the commit metadata; any without a passing report are retried.
        """
        commit = self._gold.latest_commit()
        completed_days = set(commit.loads)
        if last_step := commit.notes.get("last_catch_up"):
            reports = self.warehouse[GOLD_RUN_REPORTS].read()
            passed = reports.filter(col("run_id") == last_step["run_id"]).filter(
                "validation_passed"
            )
            completed_days -= set(last_step["days"]) - set(
                collect_distinct_days(passed, "target_date")
            )
        missing_days = [
            day for day in map(str, day_range(start, end)) if day not in completed_days
        ]
        run_id = f"catch_up_{start}_{end}"
        reports = [
            self.refresh(days, run_id, last_catch_up={"run_id": run_id, "days": days})
            for days in list(batched(missing_days, days_per_step)) or [()]
        ]
        return union_by_name(reports)

    def refresh_late_days(self, since: datetime | None = None) -> DataFrame:
        """Recompute only the days with events that reached the broker at or after ``since``.

        Defaults to the previous run's watermark, which advances only after the days are written
        and validated, so a failed run loses no data. For stored events the watermark tracks commit
        times, which avoids a scan and cannot miss slow loads; an explicit ``since`` leaves that
        watermark unchanged.
        """
        if since is None:
            watermark = self._gold.latest_commit().notes.get("next_arrival", 0)
        else:
            watermark = epoch_micros(since)
        if since is None and self.last_commits is not None:
            arrival_times = {
                day: ts for day, ts in self.last_commits.items() if ts >= watermark
            }
        else:
            new_events = self.read_events(None).filter(
                f"appended_at >= timestamp_micros({watermark})"
            )
            latest = new_events.groupBy("event_date").agg(
                F.max("appended_at").alias("at")
            )
            arrival_times = dict(
                latest.selectExpr("string(event_date)", "unix_micros(at)").collect()
            )
        report = self.refresh(sorted(arrival_times), f"late_days_since_{watermark}")
        if arrival_times and (since is None or self.last_commits is None):
            self._gold.note(next_arrival=max(arrival_times.values()) + 1)
        return report

    def stage_and_publish(self, first: date, last: date) -> DataFrame:
        """Stage a date range and publish it only if every day's counts match the source events."""
        days = day_range(first, last)
        run_id = f"publish_{first}_{last}"
        events = self.read_events(days)
        profile = _check_source(events, days)
        with self._gold.exclusive(run_id):
            staged = self.warehouse[ACTIVITY_STAGING].append(self._activity(events))
            report = checkpoint(
                build_run_report(profile, self._gold.read(days), staged, days, run_id)
            )
            _require_check_passed(report, "counts_match")
            self._gold.replace(staged, days, notes={KEPT_BY: None})
        return self._store(report)

    def refresh(
        self,
        days: Sequence[Day],
        run_id: str,
        compact_months: bool = False,
        **notes: object,
    ) -> DataFrame:
        """Profile, overwrite, validate and report on ``days``. Days without events are cleared."""
        if not days:
            return create_empty_df(self.warehouse.spark, GOLD_RUN_REPORTS.columns)
        events = self.read_events(days)
        profile = _check_source(events, days)
        with self._gold.exclusive(run_id):
            before = self._gold.read(days)
            self._gold.replace(
                self._activity(events), days, notes=notes | {KEPT_BY: None}
            )
            if compact_months:
                compact_gold_months(self.warehouse, days)
            after = self._gold.read(days)
        report = self._store(build_run_report(profile, before, after, days, run_id))
        _require_check_passed(report, "validation_passed")
        return report

    @property
    def _gold(self) -> Table:
        return self.warehouse[GOLD_USER_ACTIVITY]

    def _activity(self, events: DataFrame) -> DataFrame:
        return add_audit_columns(daily_user_activity(events, self.versions))

    def _store(self, report: DataFrame) -> DataFrame:
        return self.warehouse[GOLD_RUN_REPORTS].append(
            add_audit_columns(report), gather=False
        )


def refresh_changed_users(warehouse: Warehouse) -> None:
    """Update the user attributes in gold activity for users who changed since the last call.

    Only unprocessed user loads are scanned for changes, and only rows whose attributes differ get
    a new version.
    """
    users = warehouse[SILVER_USERS]
    gold = warehouse[GOLD_USER_ACTIVITY]
    snapshot = users.latest_commit()
    seen_loads = set(gold.latest_commit().notes.get("seen_user_loads", []))
    new_loads = {
        name: new
        for name, loads in snapshot.loads.items()
        if (new := [*{*loads} - seen_loads])
    }
    if not new_loads:
        return
    filter_changed_users = build_user_filter(users.read(as_of=Commit(loads=new_loads)))
    attributes_expr = f"struct({', '.join(_USER_COLUMNS)})"
    with gold.exclusive("changed_users"):
        current_activity = get_latest_activity(filter_changed_users(gold.read()))
        metrics = current_activity.selectExpr("*", f"{attributes_expr} AS before").drop(
            *_USER_COLUMNS
        )
        updates = (
            join_latest_user(metrics, filter_changed_users(users.read(as_of=snapshot)))
            .filter(f"before != {attributes_expr}")
            .selectExpr(
                *ACTIVITY_SCHEMA,
                "current_timestamp() AS _computed_at",
                "greatest(unix_millis(current_timestamp()), _version + 1) AS _version",
            )
        )
        gold.append(
            updates,
            notes={"seen_user_loads": sorted(set().union(*snapshot.loads.values()))},
        )


def _check_source(events: DataFrame, days: Sequence[Day]) -> DataFrame:
    """Return the per-day event profile, warning about empty days before they are cleared."""
    profile = (
        profile_days(events).selectExpr("*", "string(target_date) AS name").toArrow()
    )
    if empty_days := sorted(set(map(str, days)) - set(profile["name"].to_pylist())):
        log.warning("No events on %s", ", ".join(empty_days))
    return events.sparkSession.createDataFrame(profile.drop_columns("name"))


def _require_check_passed(report: DataFrame, check_column: str) -> None:
    if (
        failed_days := report.filter(f"NOT {check_column}")
        .selectExpr("string(target_date)")
        .collect()
    ):
        raise ValidationError(
            f"{check_column} is false on {', '.join(sorted(day for (day,) in failed_days))}"
        )
