"""Test that profile validity intervals are exact even though events are aggregated before the shuffle."""

from datetime import datetime, timedelta

from feedgauge.jobs import users
from feedgauge.jobs.users_sql import PROFILE_HISTORY
from tests.building import append_rows, make_message, view
from tests.comparing import assert_matches_sql
from tests.measuring import counted_rows

NOON = datetime(2023, 1, 14, 12)


def seconds_after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def test_unchanged_profile_writes_one_row_per_user_hour_in_both_shuffles(
    spark, tmp_path
):
    feed = [
        view(user, seconds_after_noon(second))
        for user in range(5)
        for second in range(0, 7200, 60)
    ]
    source = append_rows(tmp_path, feed_actions=feed + [view(0, NOON)] * 1000)
    with counted_rows(spark) as row_counts:
        assert_matches_sql(
            users.profile_history(spark, source), PROFILE_HISTORY, source
        )
    user_hours = 5 * 2
    assert row_counts["shuffled"] == 2 * user_hours


def test_intervals_are_exact_with_ties_nulls_and_duplicates_across_files(
    spark, tmp_path
):
    feed = [view(1, seconds_after_noon(second)) for second in (0, 10, 10.000002, 3600)]
    feed += [
        view(2, seconds_after_noon(5), os=None),
        view(2, NOON, os=None),
        view(None),
        view(3, None),
    ]
    messages = [
        make_message(1, 2, seconds_after_noon(10), os=None),
        make_message(1, 2, seconds_after_noon(10.000001), os=None),
        make_message(1, 2, None, os="Android"),
        make_message(2, 1, seconds_after_noon(3600), os=None),
        make_message(2, 1, seconds_after_noon(3601), os=""),
    ]
    append_rows(tmp_path, feed_actions=feed, message_actions=messages)
    intervals = users.profile_history(spark, append_rows(tmp_path, feed_actions=feed))
    assert sorted(intervals.drop("gender", "age").collect()) == [
        (1, NOON, seconds_after_noon(10.000001), "iOS"),
        (1, seconds_after_noon(10.000001), seconds_after_noon(10.000002), None),
        (1, seconds_after_noon(10.000002), None, "iOS"),
        (2, NOON, seconds_after_noon(3601), None),
        (2, seconds_after_noon(3601), None, ""),
    ]
