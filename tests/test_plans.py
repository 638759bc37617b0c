"""Physical plans of the read-only jobs: no cartesian products, no row-at-a-time Python."""

import pytest

from playmart import jobs

READ_ONLY = [
    "most_played_songs", "peak_usage_hours", "user_demographics", "daily_active_users",
    "monthly_active_users", "session_summary", "listening_time_per_user", "error_rate_by_hour",
    "platform_mix", "plays_cube", "registration_cohorts", "latest_user_profile", "level_changes",
    "user_level_history", "session_flow", "inactivity_sessions", "listening_streaks",
    "weekly_retention", "upgrade_funnel", "churned_users", "duplicate_events",
    "plays_by_hour", "plays_by_weekday_hour", "rolling_7day_plays", "top_artists",
    "top_songs_per_day", "top_songs_by_level", "plays_by_state", "release_decade_mix",
    "demographics_by_location", "catalog_match_rate", "unmatched_plays", "dedupe_catalog",
    "canonical_artists", "artist_name_variants", "profile_anomalies", "validate_event_schema",
    "validate_song_schema", "quarantine_summary", "late_arrivals",
    "listening_by_hour_and_platform", "paid_conversion_by_cohort", "session_length_by_tier",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert "ReadSchema" in plan or "Scan" in plan


@pytest.mark.parametrize("name", ["duplicate_events", "distinct_rows"])
def test_whole_rows_are_only_held_after_the_shuffle(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
