"""Analyze visit sequences: sessionization, item transitions and co-visits.

All functions take *visits* with non-null ``user_id``, ``item`` and timestamp ``at`` columns.
None of them sorts all of a user's visits in a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
)

from corate.functions.scalars import to_microseconds, time_bucket
from corate.operators.ordering import top_k, with_position
from corate.operators.pairing import as_second
from corate.operators.skew import (
    JoinLoad,
    exclude_flagged_pairs,
    lookup_join,
    tiled_join,
)
from corate.storage.scratch import materialize, materialize_with_count

DEFAULT_SESSION_GAP = timedelta(minutes=30)
# An average of more nearby visits per visit than this indicates bot traffic.
MAX_HUMAN_PARTNERS = 200


def sessionize_visits(
    visits: DataFrame, gap: timedelta = DEFAULT_SESSION_GAP
) -> DataFrame:
    """Return materialized distinct ``user_id`` and ``item`` rows, with a session key as ``user_id``.

    Inactivity longer than ``gap`` starts a new session. That cannot occur within a time slot of
    length ``gap``, so only a user's slots need sorting, and the time range bounds their number.
    """
    bucketed = visits.withColumn("slot", time_bucket(col("at"), gap))
    event_micros = unix_micros("at")
    slot_bounds = bucketed.groupBy("user_id", "slot").agg(
        F.min(event_micros).alias("first"), F.max(event_micros).alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_new_session = col("first") - lag("last").over(user_window) > to_microseconds(gap)
    sessions = slot_bounds.withColumn("follows_pause", is_new_session).select(
        "user_id", "slot", count_if("follows_pause").over(user_window).alias("session")
    )
    sessionized = lookup_join(bucketed, sessions, ["user_id", "slot"])
    session_key = struct("user_id", "session").alias("user_id")
    return materialize(sessionized.select(session_key, "item").distinct())


def join_next_visits(visits: DataFrame, lookahead: int = 1) -> DataFrame:
    """Join each visit to the user's next ``lookahead`` visits, whose columns are suffixed with 2.

    Visits need a unique ``event_id`` to break ties between equal timestamps.
    """
    numbered = with_position(materialize(visits), ["user_id", "at", "event_id"])
    next_positions = explode(sequence(col("position") + 1, col("position") + lookahead))
    next_visits = as_second(numbered, "user_id")
    return numbered.withColumn("position2", next_positions).join(
        next_visits, ["user_id", "position2"]
    )


def rank_next_places(
    visits: DataFrame, within: timedelta = timedelta(hours=24), k: int = 5
) -> DataFrame:
    """For each ``item``, return the ``k`` places ``item2`` that the most users visit next.

    ``movers`` counts distinct users and ``moves`` counts transitions. ``share`` is the fraction of
    all transitions from ``item``.
    """
    is_within_limit = unix_micros("at2") - unix_micros("at") <= to_microseconds(within)
    transitions = join_next_visits(visits).filter(
        is_within_limit & (col("item") != col("item2"))
    )
    transition_counts = materialize(
        transitions.groupBy("item", "item2").agg(
            count_distinct("user_id").alias("movers"), count("*").alias("moves")
        )
    )
    departures = transition_counts.groupBy("item").agg(
        F.sum("moves").alias("departures")
    )
    top_transitions = top_k(
        transition_counts, "item", [desc("movers"), desc("moves"), "item2"], k
    )
    share = (col("moves") / col("departures")).alias("share")
    return top_transitions.join(departures, "item").select(
        "item", "rank", "item2", "movers", "moves", share
    )


def _explode_adjacent_slots() -> Column:
    return expr("explode(sequence(slot - 1, slot + 1))")


def _flag_most_visited_items(visits: DataFrame) -> DataFrame:
    """Add an ``is_favorite`` flag that marks each user's most visited item."""
    visit_counts = visits.groupBy("user_id", "item").count()
    most_visited = visit_counts.groupBy("user_id").agg(
        max_by("item", "count").alias("favorite")
    )
    joined = lookup_join(visits, most_visited, "user_id")
    return materialize(
        joined.select(*visits.columns, expr("item = favorite AS is_favorite"))
    )


def _join_adjacent_slots(visits: DataFrame) -> DataFrame:
    """Join each new visit to the user's visits in the same and the two adjacent time slots.

    Pairs of visits to the same item may be omitted. This avoids a quadratic join when a bot
    reloads one page all day.
    """

    def build_join_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.filter("is_fresh").withColumn(
            "slot", _explode_adjacent_slots()
        ), as_second(df, *join_keys)

    join_keys = ["user_id", "slot"]
    visits, num_visits = materialize_with_count(visits)
    left, right = build_join_sides(visits)
    load = JoinLoad.of_join(left, right, join_keys)
    if load.joined_rows <= MAX_HUMAN_PARTNERS * num_visits:
        return tiled_join(left, right, join_keys, load)
    left, right = build_join_sides(_flag_most_visited_items(visits))
    return tiled_join(
        left, exclude_flagged_pairs(right, "is_favorite"), [*join_keys, "is_favorite"]
    )


def find_new_covisits(
    new_visits: DataFrame, history: DataFrame, within: timedelta = DEFAULT_SESSION_GAP
) -> DataFrame:
    """Count the co-visits that ``new_visits`` add to ``history``. Both must be materialized.

    A co-visit is two visits by one user to different items, at most ``within`` apart.

    Returns:
        ``item`` < ``item2``, the number of new ``covisits``, and the latest visit time as
        ``last_seen``.
    """
    columns = "user_id", "item", "at", time_bucket(col("at"), within).alias("slot")
    new_visits = new_visits.select(*columns, lit(True).alias("is_fresh"))
    history = history.select(*columns, lit(False).alias("is_fresh"))
    affected_slots = new_visits.select(
        "user_id", _explode_adjacent_slots().alias("slot")
    ).distinct()
    combined = new_visits.union(
        lookup_join(history, affected_slots, ["user_id", "slot"], "left_semi")
    )
    visit_pairs = _join_adjacent_slots(
        combined.groupBy(combined.columns).agg(count("*").alias("visits"))
    )
    return (
        visit_pairs.filter("item < item2 OR (item > item2 AND NOT is_fresh2)")
        .filter(
            F.abs(unix_micros("at") - unix_micros("at2")) <= to_microseconds(within)
        )
        .groupBy(
            least("item", "item2").alias("item"),
            greatest("item", "item2").alias("item2"),
        )
        .agg(
            F.sum(col("visits") * col("visits2")).alias("covisits"),
            F.max(greatest("at", "at2")).alias("last_seen"),
        )
    )
