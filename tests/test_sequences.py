"""Tests for sessionization, transitions and co-visits at time window boundaries."""

from collections import defaultdict

from corate.operators import sequences
from tests.support import assert_rows, at

VISITS_SCHEMA = "user_id bigint, item string, at timestamp, event_id bigint"


def make_visits(table, *visits):
    return table(
        VISITS_SCHEMA,
        [
            (user, item, ts, event_id)
            for event_id, (user, item, ts) in enumerate(visits)
        ],
    )


def test_session_ends_only_when_inactivity_exceeds_gap(table):
    pre_epoch_days = -30_000
    visits_df = make_visits(
        table,
        (1, "a", at(minutes=29)),
        (1, "b", at(minutes=59)),
        (1, "a", at(minutes=89)),
        (1, "c", at(minutes=119, microseconds=1)),
        (2, "d", at(minutes=59)),
        (2, "e", at(days=pre_epoch_days, minutes=-1)),
        (2, "f", at(days=pre_epoch_days, minutes=1)),
    )
    items_by_session = defaultdict(str)
    for session_id, item in (
        sequences.sessionize_visits(visits_df).orderBy("item").collect()
    ):
        items_by_session[session_id] += item
    assert sorted(items_by_session.values()) == ["ab", "c", "d", "ef"]


def test_transition_requires_location_change_within_one_day(table):
    visits_df = make_visits(
        table,
        (1, "b", at()),
        (1, "a", at()),
        (1, "a", at(days=1)),
        (1, "c", at(days=2)),
        (1, "d", at(days=3, microseconds=1)),
        (2, "a", at(days=3, hours=1)),
        (2, "b", at(days=3, hours=2)),
    )
    assert_rows(
        sequences.rank_next_places(visits_df),
        [("b", 1, "a", 1, 1, 1.0), ("a", 1, "b", 1, 1, 0.5), ("a", 2, "c", 1, 1, 0.5)],
    )


def test_single_user_transitions_are_detected_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    visits_df = session.range(3001).selectExpr(
        "1 AS user_id", "id % 3 AS item", "timestamp_seconds(0) AS at", "id AS event_id"
    )
    transitions_df = sequences.rank_next_places(visits_df).select(
        "item", "item2", "moves"
    )
    assert_rows(transitions_df, [(0, 1, 1000), (1, 2, 1000), (2, 0, 1000)])


def test_new_visits_are_paired_once_with_new_and_previous_visits(table, small_tiles):
    previous_visits_df = make_visits(
        table, (1, "a", at()), (1, "a", at()), (1, "z", at()), (2, "a", at())
    )
    window_end = at(minutes=30)
    times_after_window = [at(minutes=30, microseconds=n) for n in range(1, 7)]
    new_visits_df = make_visits(
        table, (1, "m", window_end), *((1, "b", ts) for ts in times_after_window)
    )
    assert_rows(
        sequences.find_new_covisits(new_visits_df, previous_visits_df),
        [
            ("a", "m", 2, window_end),
            ("m", "z", 1, window_end),
            ("b", "m", 6, times_after_window[-1]),
        ],
    )


def test_repeated_bot_visits_to_one_page_are_not_self_joined(spark):
    """Self-joining the bot's visits to that page alone would produce ninety billion rows."""
    visits_df = spark.range(300_002).selectExpr(
        "id div 1000000 AS user_id",
        "least(id, 2) AS item",
        "timestamp_millis(id) AS at",
    )
    covisits_df = sequences.find_new_covisits(
        visits_df, visits_df.filter("item < 0")
    ).drop("last_seen")
    assert_rows(covisits_df, [(0, 1, 1), (0, 2, 300_000), (1, 2, 300_000)])
