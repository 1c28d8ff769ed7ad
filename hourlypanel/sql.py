"""SQL statements (DuckDB dialect) of query results, keyed by query name, for testing the jobs."""

from hourlypanel.jobs import ingest_sql as I
from hourlypanel.jobs import panel_sql as P
from hourlypanel.jobs import reports_sql as R

STATEMENTS = {
    # sources
    "raw_status_to_hourly_silver": I.RAW_STATUS_TO_HOURLY_SILVER,
    "status_file_manifest": I.STATUS_FILE_MANIFEST,
    "status_hourly_rollup_all_files": I.STATUS_HOURLY_ROLLUP_ALL_FILES,
    "stream_status_to_hourly": I.STATUS_HOURLY_ROLLUP_ALL_FILES,
    "conform_parts_schema": I.CONFORM_PARTS_SCHEMA,
    "readings_to_long_table": I.READINGS_TO_LONG_TABLE,
    "readings_source_summary": I.READINGS_SOURCE_SUMMARY,
    "feed_snapshot_catalog": I.FEED_SNAPSHOT_CATALOG,
    "feed_status_rows": I.FEED_STATUS_ROWS,
    "feed_station_directory": I.FEED_STATION_DIRECTORY,
    "search_station_names": I.SEARCH_STATION_NAMES,
    "feed_status_quarantine": I.FEED_STATUS_QUARANTINE,
    "stream_latest_station_status": I.STREAM_LATEST_STATION_STATUS,
    "readings_to_hourly_weather": I.READINGS_TO_HOURLY_WEATHER,
    "empty_full_episodes": I.EMPTY_FULL_EPISODES,
    "bike_flows_by_hour": I.BIKE_FLOWS_BY_HOUR,
    "monthly_station_report": I.MONTHLY_STATION_REPORT,
    "station_directory_history": I.STATION_DIRECTORY_HISTORY,
    "calendar_source_summary": P.CALENDAR_SOURCE_SUMMARY,
    "weather_payloads_to_hourly": P.WEATHER_PAYLOADS_TO_HOURLY,
    "holiday_dates_from_calendar": P.HOLIDAY_DATES_FROM_CALENDAR,
    "calendar_files_to_events": P.CALENDAR_FILES_TO_EVENTS,
    "calendar_events_by_scope": P.CALENDAR_EVENTS_BY_SCOPE,
    # dedup strategies
    "dedup_first": R.DEDUP_FIRST,
    "dedup_first_per_part": R.DEDUP_FIRST_PER_PART,
    "dedup_avg_max": R.DEDUP_AVG_MAX,
    "dedup_any_nonnull": R.DEDUP_ANY_NONNULL,
    "dedup_weighted": R.DEDUP_WEIGHTED,
    # panel layers
    "build_gold_parts": P.BUILD_GOLD_PARTS,
    "rebuild_gold_route_avg": P.REBUILD_GOLD_ROUTE_AVG,
    "finalize_gold": P.FINALIZE_GOLD,
    "incremental_gold_upsert": P.FINALIZE_GOLD,
    "gold_plus_holidays": P.GOLD_PLUS_HOLIDAYS,
    "build_bi_table": P.BUILD_BI_TABLE,
    "build_feature_table": P.BUILD_FEATURE_TABLE,
    # quality
    "duplicate_report": R.DUPLICATE_REPORT,
    "surplus_row_count": R.SURPLUS_ROW_COUNT,
    "repeated_key_count": R.REPEATED_KEY_COUNT,
    "clip_audit_by_part": R.CLIP_AUDIT_BY_PART,
    "rule_violations": R.RULE_VIOLATIONS,
    "capacity_check": R.CAPACITY_CHECK,
    "occupancy_by_station": R.OCCUPANCY_BY_STATION,
    "table_profile": R.TABLE_PROFILE,
    "holiday_totals": R.HOLIDAY_TOTALS,
    "flag_rates": R.FLAG_RATES,
    "lag_completeness": R.LAG_COMPLETENESS,
    # coverage
    "station_coverage": R.STATION_COVERAGE,
    "coverage_ecdf": R.COVERAGE_ECDF,
    "coverage_extremes": R.COVERAGE_EXTREMES,
    "coverage_tags_local": R.COVERAGE_TAGS_LOCAL,
    "coverage_tag_counts": R.COVERAGE_TAG_COUNTS,
    "stations_below_thresholds": R.STATIONS_BELOW_THRESHOLDS,
    "eligible_stations": R.ELIGIBLE_STATIONS,
    "eligible_panel_rows": R.ELIGIBLE_PANEL_ROWS,
    "station_quality": R.STATION_QUALITY,
    # exploratory statistics
    "mean_by_hour": R.MEAN_BY_HOUR,
    "mean_by_weekday": R.MEAN_BY_WEEKDAY,
    "mean_by_month": R.MEAN_BY_MONTH,
    "weekly_heatmap": R.WEEKLY_HEATMAP,
    "holiday_effect_by_hour": R.HOLIDAY_EFFECT_BY_HOUR,
    "rain_binned_mean": R.RAIN_BINNED_MEAN,
    "bikes_unit_histogram": R.BIKES_UNIT_HISTOGRAM,
    "measure_percentiles": R.MEASURE_PERCENTILES,
    "describe_measures": R.DESCRIBE_MEASURES,
    "pearson_correlations": R.PEARSON_CORRELATIONS,
    "top_correlations_with_bikes": R.TOP_CORRELATIONS_WITH_BIKES,
    "station_rows_histogram": R.STATION_ROWS_HISTOGRAM,
    "most_variable_stations": R.MOST_VARIABLE_STATIONS,
    "stats_by_holiday_scope": R.STATS_BY_HOLIDAY_SCOPE,
    "box_stats_by_flag": R.BOX_STATS_BY_FLAG,
    "holiday_listing": R.HOLIDAY_LISTING,
    "top_holiday_scopes": R.TOP_HOLIDAY_SCOPES,
    "flagship_holiday_hour_profile": R.FLAGSHIP_HOLIDAY_HOUR_PROFILE,
    "hash_sample": R.HASH_SAMPLE,
    # splits and baselines
    "split_time_quantile": R.SPLIT_TIME_QUANTILE,
    "split_time_index": R.SPLIT_TIME_INDEX,
    "split_fixed_cut": R.SPLIT_FIXED_CUT,
    "split_by_position": R.SPLIT_BY_POSITION,
    "split_random_hash": R.SPLIT_RANDOM_HASH,
    "training_medians": R.TRAINING_MEDIANS,
    "one_hot_scope": R.ONE_HOT_SCOPE,
    "naive_baseline_errors": R.NAIVE_BASELINE_ERRORS,
}
