"""Select the source records that were added or modified since the last run."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    lit,
    sequence,
    when,
)

from litsieve.operators.scaling import prepare_lookup_join

# Lookback into the previous window, so that time zone differences cannot cause missed changes.
OVERLAP_DAYS = 1


class RunRefusedError(RuntimeError):
    """Raised when an update is requested before any run has completed, or less than a day after the last one."""


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def holds(self, date_col: str) -> Column:
        """Return whether the date in ``date_col`` falls within the window. Null dates evaluate to false."""
        return coalesce(col(date_col).between(self.start, self.end), lit(False))


def change_window(last_run: date | None, today: date) -> DateWindow:
    """Return the date window for an incremental update. The source refreshes daily, so earlier reruns are rejected."""
    if last_run is None:
        raise RunRefusedError("No run has finished yet; start with a setup run")
    if today <= last_run:
        raise RunRefusedError(
            f"The last run was on {last_run}; the next must be at least one day later"
        )
    return DateWindow(last_run - timedelta(days=OVERLAP_DAYS), today)


def last_run_date(run_log: DataFrame) -> date | None:
    """Return the date of the latest successful run."""
    return run_log.filter("run_status = 'done'").agg(F.max("as_of")).first()[0]


def entered_in(catalogue: DataFrame, window: DateWindow) -> DataFrame:
    """Filter to records added to the source within the window."""
    return catalogue.filter(col("entered_date").between(window.start, window.end))


def modified_in(catalogue: DataFrame, window: DateWindow) -> DataFrame:
    """Filter to records last modified in the source within the window."""
    return catalogue.filter(col("modified_date").between(window.start, window.end))


def changed_in(catalogue: DataFrame, window: DateWindow) -> DataFrame:
    """Filter to records added or modified within the window, in a single scan and without duplicating rows."""
    entered, modified = (
        col(name).between(window.start, window.end)
        for name in ("entered_date", "modified_date")
    )
    return catalogue.filter(entered | modified)


def find_missed_changes(catalogue: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return records whose last change was covered only by failed runs, with ``change_date`` and ``failed_run``.

    This audits a log in which every run advanced the watermark, whether or not it succeeded. The windows are
    exploded to one row per day, which turns the range lookup into an equi-join with a calendar-sized table.
    """
    previous_date = lag("as_of").over(Window.orderBy("run_id"))
    start = when(col("run_kind") != "setup", date_sub(previous_date, OVERLAP_DAYS))
    # This date precedes every window boundary, so all earlier dates can be clamped to it.
    min_date = lit(
        run_log.agg(date_sub(F.min("as_of"), OVERLAP_DAYS + 1)).first()[0]
    ).cast("date")
    windows = run_log.withColumn("start", coalesce(start, min_date)).filter(
        "start <= as_of"
    )
    gaps = (
        windows.withColumn("day", explode(sequence("start", "as_of")))
        .groupBy("day")
        .agg(
            F.min("run_id").alias("failed_run"),
            expr("bool_or(run_status = 'done') AS is_covered"),
        )
        .filter("NOT is_covered")
    )
    changes = catalogue.withColumn(
        "change_date", greatest("entered_date", "modified_date")
    )
    in_gap = greatest("change_date", min_date) == col("day")
    return changes.join(prepare_lookup_join(gaps), in_gap).drop("day", "is_covered")
