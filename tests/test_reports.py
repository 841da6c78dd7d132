"""Every report matches its SQL statement on the sample tables and on odd rows."""

from __future__ import annotations

import pytest

from velocast.plans import reports as P
from tests.sql_check import assert_same_rows

CASES = [
    ("coldest_moments", P.coldest_moments, P.COLDEST_MOMENTS_SQL),
    ("workingday_conditions", P.workingday_conditions, P.WORKINGDAY_CONDITIONS_SQL),
    ("top_week_demand", P.top_week_demand, P.TOP_WEEK_DEMAND_SQL),
    ("demand_by_humidity", P.demand_by_humidity, P.DEMAND_BY_HUMIDITY_SQL),
    ("peak_demand_time", P.peak_demand_time, P.PEAK_DEMAND_TIME_SQL),
    ("calendar_demand", P.calendar_demand, P.CALENDAR_DEMAND_SQL),
    ("demand_extremes", P.demand_extremes, P.DEMAND_EXTREMES_SQL),
    ("best_weekday_hours", P.best_weekday_hours, P.BEST_WEEKDAY_HOURS_SQL),
    ("worst_weekday_hours", P.worst_weekday_hours, P.WORST_WEEKDAY_HOURS_SQL),
    ("temperature_frequency", P.temperature_frequency, P.TEMPERATURE_FREQUENCY_SQL),
    ("weather_frequency", P.weather_frequency, P.WEATHER_FREQUENCY_SQL),
    ("monthly_windspeed", P.monthly_windspeed, P.MONTHLY_WINDSPEED_SQL),
    ("monthly_humidity", P.monthly_humidity, P.MONTHLY_HUMIDITY_SQL),
    ("demand_by_temperature", P.demand_by_temperature, P.DEMAND_BY_TEMPERATURE_SQL),
    ("monthly_summary", P.monthly_summary, P.MONTHLY_SUMMARY_SQL),
    ("monthly_demand", P.monthly_demand, P.MONTHLY_DEMAND_SQL),
    ("peak_month_summary", P.peak_month_summary, P.PEAK_MONTH_SUMMARY_SQL),
    ("yearly_monthly_summary", P.yearly_monthly_summary, P.YEARLY_MONTHLY_SUMMARY_SQL),
    ("zone_calendar_demand", P.zone_calendar_demand, P.ZONE_CALENDAR_DEMAND_SQL),
    ("station_hourly_profile", P.station_hourly_profile, P.STATION_HOURLY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
