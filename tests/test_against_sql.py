"""Every query with a reference SQL statement gives the same rows as DuckDB
running that statement over the same tables."""

from __future__ import annotations

import pytest

from incimart.plans import accidents, accidents_sql, cases, cases_sql, crimes, crimes_sql, mart, mart_sql
from incimart.plans import reports, reports_sql

from compare import assert_matches_sql, data_dir

# (query function, reference SQL, whether the order of rows is specified)
CASES = {
    "accident_records_conformed": (accidents.accident_records_conformed, accidents_sql.ACCIDENT_RECORDS_CONFORMED_SQL, False),
    "accident_counts_by_day_state": (accidents.accident_counts_by_day_state, accidents_sql.ACCIDENT_COUNTS_BY_DAY_STATE_SQL, False),
    "accident_rejects_by_reason": (accidents.accident_rejects_by_reason, accidents_sql.ACCIDENT_REJECTS_BY_REASON_SQL, True),
    "accident_severity_by_state_month": (accidents.accident_severity_by_state_month, accidents_sql.ACCIDENT_SEVERITY_BY_STATE_MONTH_SQL, False),
    "accident_casualties_by_state": (accidents.accident_casualties_by_state, accidents_sql.ACCIDENT_CASUALTIES_BY_STATE_SQL, False),
    "accident_hour_weekday_heatmap": (accidents.accident_hour_weekday_heatmap, accidents_sql.ACCIDENT_HOUR_WEEKDAY_HEATMAP_SQL, False),
    "accident_types_by_state": (accidents.accident_types_by_state, accidents_sql.ACCIDENT_TYPES_BY_STATE_SQL, False),
    "alcohol_involvement_by_state": (accidents.alcohol_involvement_by_state, accidents_sql.ALCOHOL_INVOLVEMENT_BY_STATE_SQL, False),
    "driver_age_sex_profile": (accidents.driver_age_sex_profile, accidents_sql.DRIVER_AGE_SEX_PROFILE_SQL, False),
    "top_municipalities_by_state": (accidents.top_municipalities_by_state, accidents_sql.TOP_MUNICIPALITIES_BY_STATE_SQL, False),
    "fatality_by_cause_and_road": (accidents.fatality_by_cause_and_road, accidents_sql.FATALITY_BY_CAUSE_AND_ROAD_SQL, False),
    "accident_duplicate_rows": (accidents.accident_duplicate_rows, accidents_sql.ACCIDENT_DUPLICATE_ROWS_SQL, False),
    "accident_peak_hours_by_state": (accidents.accident_peak_hours_by_state, accidents_sql.ACCIDENT_PEAK_HOURS_BY_STATE_SQL, False),
    "crime_status_transitions": (crimes.crime_status_transitions, crimes_sql.CRIME_STATUS_TRANSITIONS_SQL, False),
    "crime_hour_weekday_heatmap": (crimes.crime_hour_weekday_heatmap, crimes_sql.CRIME_HOUR_WEEKDAY_HEATMAP_SQL, False),
    "accident_store_partitioned": (accidents.accident_store_partitioned, accidents_sql.ACCIDENT_STORE_PARTITIONED_SQL, False),
    "crime_counts_by_day_state": (crimes.crime_counts_by_day_state, crimes_sql.CRIME_COUNTS_BY_DAY_STATE_SQL, False),
    "own_crime_counts_by_day": (crimes.own_crime_counts_by_day, crimes_sql.OWN_CRIME_COUNTS_BY_DAY_SQL, False),
    "crime_report_latest_version": (crimes.crime_report_latest_version, crimes_sql.CRIME_REPORT_LATEST_VERSION_SQL, False),
    "crime_report_dedup": (crimes.crime_report_dedup, crimes_sql.CRIME_REPORT_DEDUP_SQL, False),
    "crime_feed_typed": (crimes.crime_feed_typed, crimes_sql.CRIME_FEED_TYPED_SQL, False),
    "crime_feed_validation_summary": (crimes.crime_feed_validation_summary, crimes_sql.CRIME_FEED_VALIDATION_SUMMARY_SQL, True),
    "case_file_counts_by_day": (cases.case_file_counts_by_day, cases_sql.CASE_FILE_COUNTS_BY_DAY_SQL, False),
    "case_files_by_borough_month": (cases.case_files_by_borough_month, cases_sql.CASE_FILES_BY_BOROUGH_MONTH_SQL, False),
    "case_geo_grid_hotspots": (cases.case_geo_grid_hotspots, cases_sql.CASE_GEO_GRID_HOTSPOTS_SQL, True),
    "case_geo_quality": (cases.case_geo_quality, cases_sql.CASE_GEO_QUALITY_SQL, True),
    "case_reporting_delay_by_category": (cases.case_reporting_delay_by_category, cases_sql.CASE_REPORTING_DELAY_BY_CATEGORY_SQL, False),
    "external_category_monthly_trend": (cases.external_category_monthly_trend, cases_sql.EXTERNAL_CATEGORY_MONTHLY_TREND_SQL, True),
    "external_top_offences": (cases.external_top_offences, cases_sql.EXTERNAL_TOP_OFFENCES_SQL, False),
    "top_states": (reports.top_states, reports_sql.TOP_STATES_SQL, True),
    "monthly_state_trend": (reports.monthly_state_trend, reports_sql.MONTHLY_STATE_TREND_SQL, True),
    "crimes_vs_accidents_by_state": (reports.crimes_vs_accidents_by_state, reports_sql.CRIMES_VS_ACCIDENTS_BY_STATE_SQL, True),
    "load_check_top5": (reports.load_check_top5, reports_sql.LOAD_CHECK_TOP5_SQL, True),
    "mart_record_count": (reports.mart_record_count, reports_sql.MART_RECORD_COUNT_SQL, False),
    "executive_summary": (reports.executive_summary, reports_sql.EXECUTIVE_SUMMARY_SQL, False),
    "peak_days_national": (reports.peak_days_national, reports_sql.PEAK_DAYS_NATIONAL_SQL, True),
    "peak_days_by_state": (reports.peak_days_by_state, reports_sql.PEAK_DAYS_BY_STATE_SQL, False),
    "state_share_of_national": (reports.state_share_of_national, reports_sql.STATE_SHARE_OF_NATIONAL_SQL, False),
    "rolling_7day_state_emergencies": (reports.rolling_7day_state_emergencies, reports_sql.ROLLING_7DAY_STATE_EMERGENCIES_SQL, False),
    "month_over_month_state_change": (reports.month_over_month_state_change, reports_sql.MONTH_OVER_MONTH_STATE_CHANGE_SQL, False),
    "year_over_year_state_change": (reports.year_over_year_state_change, reports_sql.YEAR_OVER_YEAR_STATE_CHANGE_SQL, False),
    "state_monthly_rank": (reports.state_monthly_rank, reports_sql.STATE_MONTHLY_RANK_SQL, False),
    "cumulative_state_totals": (reports.cumulative_state_totals, reports_sql.CUMULATIVE_STATE_TOTALS_SQL, False),
    "weekday_profile_by_state": (reports.weekday_profile_by_state, reports_sql.WEEKDAY_PROFILE_BY_STATE_SQL, False),
    "mart_gap_days": (reports.mart_gap_days, reports_sql.MART_GAP_DAYS_SQL, False),
    "state_peak_day_alerts": (reports.state_peak_day_alerts, reports_sql.STATE_PEAK_DAY_ALERTS_SQL, False),
    "daily_anomalies_zscore": (reports.daily_anomalies_zscore, reports_sql.DAILY_ANOMALIES_ZSCORE_SQL, False),
    "crime_accident_correlation": (reports.crime_accident_correlation, reports_sql.CRIME_ACCIDENT_CORRELATION_SQL, False),
    "emergency_mart_monthly_rollup": (reports.emergency_mart_monthly_rollup, reports_sql.EMERGENCY_MART_MONTHLY_ROLLUP_SQL, False),
    "mart_duplicate_keys": (reports.mart_duplicate_keys, reports_sql.MART_DUPLICATE_KEYS_SQL, False),
    "mart_total_mismatch": (reports.mart_total_mismatch, reports_sql.MART_TOTAL_MISMATCH_SQL, False),
    "mart_constraint_report": (reports.mart_constraint_report, reports_sql.MART_CONSTRAINT_REPORT_SQL, True),
    "feeds_top_states": (mart.feeds_top_states, mart_sql.FEEDS_TOP_STATES_SQL, True),
    "daily_source_comparison_full": (mart.daily_source_comparison_full, mart_sql.DAILY_SOURCE_COMPARISON_FULL_SQL, False),
    "source_row_counts": (mart.source_row_counts, mart_sql.SOURCE_ROW_COUNTS_SQL, False),
    "state_day_coverage": (mart.state_day_coverage, mart_sql.STATE_DAY_COVERAGE_SQL, False),
    "mart_vs_feeds_reconciliation": (mart.mart_vs_feeds_reconciliation, mart_sql.MART_VS_FEEDS_RECONCILIATION_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    fn, sql, ordered = CASES[name]
    d = data_dir(folder)
    assert_matches_sql(fn(spark, d), sql, d, ordered)
