"""The time-based data split and result type shared by all models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from changewake.operators.days import month_end, filter_date_range


class Forecast(NamedTuple):
    """A model's predictions and its evaluation metrics on the held-out month."""

    predictions: DataFrame
    quality: dict[str, float | None]


@dataclass(frozen=True)
class Horizon:
    """A history window starting on ``history_start`` and a target month starting on ``month``."""

    history_start: date
    month: date

    def __post_init__(self) -> None:
        if self.month.day != 1:
            raise ValueError(f"{self.month} is not the first day of a month")

    def past(self, events: DataFrame) -> DataFrame:
        """Return the events in the history window, which a model may use as input."""
        return filter_date_range(
            events, "event_date", self.history_start, self.month - timedelta(days=1)
        )

    def future(self, events: DataFrame) -> DataFrame:
        """Return the events in the target month."""
        return filter_date_range(
            events, "event_date", self.month, month_end(self.month)
        )

    def past_and_future(self, events: DataFrame) -> DataFrame:
        """Return all events needed for training and evaluation."""
        return filter_date_range(
            events, "event_date", self.history_start, month_end(self.month)
        )

    def one_month_earlier(self) -> Horizon:
        """Return the horizon for the previous month, whose outcomes are already known."""
        return Horizon(
            self.history_start, (self.month - timedelta(days=1)).replace(day=1)
        )
