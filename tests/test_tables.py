"""Table, feature and planning jobs match their SQL statements, in their stated order where they have one."""

from __future__ import annotations

import pytest

from tests.sql_check import assert_same_rows
from velocast.plans import analysis, jobs, planning, tables, timeliness

CASES = [
    (tables.column_profile, tables.COLUMN_PROFILE_SQL),
    (tables.table_extent, tables.TABLE_EXTENT_SQL),
    (tables.duplicate_id_report, tables.DUPLICATE_ID_REPORT_SQL),
    (tables.first_rows_preview, tables.FIRST_ROWS_PREVIEW_SQL),
    (tables.clean_complete_rows, tables.CLEAN_COMPLETE_ROWS_SQL),
    (analysis.category_label_codes, analysis.CATEGORY_LABEL_CODES_SQL),
    (analysis.season_one_hot, analysis.SEASON_ONE_HOT_SQL),
    (jobs.coded_tables_build, jobs.CODED_TABLES_BUILD_SQL),
    (timeliness.late_readings_report, timeliness.LATE_READINGS_REPORT_SQL),
    (timeliness.zone_late_share, timeliness.ZONE_LATE_SHARE_SQL),
    (planning.station_capacity_utilisation, planning.STATION_CAPACITY_UTILISATION_SQL),
    (planning.city_demand_rollup, planning.CITY_DEMAND_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001)


def test_a_second_export_replaces_the_first(spark, sf0001):
    first = jobs.hours_by_year_export(spark, sf0001).count()
    assert jobs.hours_by_year_export(spark, sf0001).count() == first
