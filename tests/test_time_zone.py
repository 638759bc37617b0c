"""Job results do not depend on the session time zone."""

import pytest

from playmart import jobs

ZONE_SENSITIVE = [
    "build_time", "peak_usage_hours", "daily_active_users", "plays_cube", "late_arrivals",
    "registration_cohorts", "level_changes", "stream_plays_per_minute",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_two_zones(spark, sf001, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = getattr(jobs, name)(spark, sf001).collect()
            results.append(sorted(tuple(str(v) for v in r) for r in rows))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1]
