"""Rating history: validity periods, point-in-time snapshots and burst detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_diff,
    lit,
    ln,
    try_divide,
    unix_date,
)

from corate.functions.scalars import utc_day
from corate.operators.changes import EVENT_KEY, EVENT_ORDER
from corate.operators.ordering import with_position
from corate.storage.scratch import materialize


def validity_periods(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rating history with ``[valid_from, valid_to)`` intervals.

    A rating is valid until the next event for the same user and item; ``valid_to`` is null if there
    is none. The next event is found by a self-join on position, so a key's events do not have to
    be processed by a single task.

    Args:
        events: Rating inserts, updates and deletes, from ``log_events`` or ``change_events``.
    """
    indexed = with_position(materialize(events.distinct()), [*EVENT_KEY, *EVENT_ORDER])
    end_times = indexed.selectExpr(
        *EVENT_KEY, "position - 1 AS position", "updated_at AS valid_to"
    )
    return (
        indexed.filter("rating IS NOT NULL")
        .join(end_times, [*EVENT_KEY, "position"], "left")
        .filter("valid_to IS NULL OR valid_to > updated_at")
        .selectExpr(*EVENT_KEY, "rating", "updated_at AS valid_from", "valid_to")
    )


def ratings_as_of(periods: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the ratings valid at ``timestamp``, e.g. to recompute historical similarities."""
    has_started = col("valid_from") <= timestamp
    has_not_ended = col("valid_to").isNull() | (col("valid_to") > timestamp)
    return periods.filter(has_started & has_not_ended).select(*EVENT_KEY, "rating")


def detect_rating_bursts(events: DataFrame, history_days: int = 28) -> DataFrame:
    """Find and score the UTC days on which an item's rater count exceeded its baseline.

    The baseline is the daily mean over the preceding ``history_days``, with add-one smoothing of
    the total. If raters arrive independently at that rate, the probability of a count this high is
    at most ``exp(-surprise)``. Items younger than ``history_days`` are skipped so that launches are
    not flagged. Each user counts once per day, with the mean of their ratings.

    Returns:
        ``item``, ``day``, that day's ``raters`` and ``mean_rating``, the baselines ``usual_raters``
        and ``usual_rating``, and the ``surprise`` score. A burst that also shifts the rating
        suggests a coordinated campaign.
    """
    day = utc_day(col("updated_at")).alias("day")
    per_user = (
        events.distinct()
        .groupBy("item", day, "user_id")
        .agg(avg("rating").alias("rating"))
    )
    daily_totals = per_user.groupBy("item", "day").agg(
        count("*").alias("raters"), F.sum("rating").alias("total")
    )
    # There is one row per item and day, so the number of days bounds each window partition.
    item_window = Window.partitionBy("item").orderBy(unix_date("day"))
    lookback_window = item_window.rangeBetween(-history_days, -1)
    daily_stats = daily_totals.withColumns(
        {
            "age": date_diff("day", F.min("day").over(item_window)),
            "earlier_raters": coalesce(F.sum("raters").over(lookback_window), lit(0)),
            "earlier_total": F.sum("total").over(lookback_window),
        }
    )
    raters = col("raters")
    earlier_raters = col("earlier_raters")
    baseline_raters = (earlier_raters + 1) / history_days
    surprise = raters * ln(raters / baseline_raters) - (raters - baseline_raters)
    return daily_stats.filter(
        (raters > baseline_raters) & (col("age") >= history_days)
    ).select(
        "item",
        "day",
        raters,
        (col("total") / raters).alias("mean_rating"),
        baseline_raters.alias("usual_raters"),
        try_divide("earlier_total", earlier_raters).alias("usual_rating"),
        surprise.alias("surprise"),
    )
