"""Shared helpers for monthly incremental jobs. Each version is identified by the first day of its month."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flockwise.functions.columns import period_start, timestamp
from flockwise.session import collect_bounded

LOAD_MONTH = period_start("loaded_at")


class MonthSummary(NamedTuple):
    """Row count and earliest and latest load timestamps (ISO format) for one month of a batch."""

    n_rows: int
    first: str
    last: str

    def covers(self, other: MonthSummary) -> bool:
        """Return whether this batch could be a superset of ``other``, based on row count and time range."""
        return (
            self.n_rows >= other.n_rows
            and self.first <= other.first
            and self.last >= other.last
        )


def get_load_months(df: DataFrame) -> list[date]:
    """Return the first day of each distinct load month, in ascending order."""
    return sorted(summarize_months(df))


def summarize_months(
    df: DataFrame, *, count: str = "1", since: str = "loaded_at"
) -> dict[date, MonthSummary]:
    """Return a summary of each load month in a batch. By default, only ``loaded_at`` is read.

    A pre-aggregated row represents ``count`` rows of its month, loaded between ``since`` and its own ``loaded_at``.
    """
    monthly_df = df.groupBy(expr(LOAD_MONTH)).agg(
        F.sum(expr(count)), F.min(since), F.max("loaded_at")
    )
    return {
        month: MonthSummary(n_rows, first.isoformat(), last.isoformat())
        for month, n_rows, first, last in zip(
            *collect_bounded(monthly_df, "months").to_pydict().values(), strict=True
        )
    }


def months_to_merge(
    batch_df: DataFrame, merged: Mapping[date, MonthSummary]
) -> dict[date, MonthSummary]:
    """Return summaries, sorted by month, for new months and for the latest merged month if it has new rows.

    Unchanged months are skipped. Each version depends on the previous one, so any other change to history raises
    ``ValueError``, as does a batch that is missing rows already merged for its month.
    """
    changed = {
        month: new
        for month, new in sorted(summarize_months(batch_df).items())
        if new != merged.get(month)
    }
    for month, summary in changed.items():
        if month < max(merged, default=month):
            raise ValueError(
                f"{month:%Y-%m} arrives after {max(merged):%Y-%m} was merged; rebuild in a new folder"
            )
        if month in merged and not summary.covers(merged[month]):
            raise ValueError(
                f"{month:%Y-%m} comes without rows that were merged before; deliver all of it so far"
            )
    return changed


def loaded_in(*months: date) -> str:
    """Build a filter for rows loaded in the given months, using ranges to enable Parquet predicate pushdown."""
    ranges: list[list[date]] = []
    for month in sorted(months):
        if not ranges or ranges[-1][1] != month:
            ranges.append([month, month])
        ranges[-1][1] = (month + timedelta(days=31)).replace(day=1)
    predicates = [
        f"loaded_at >= {timestamp(start)} AND loaded_at < {timestamp(end)}"
        for start, end in ranges
    ]
    return f"({' OR '.join(predicates) or 'FALSE'})"
