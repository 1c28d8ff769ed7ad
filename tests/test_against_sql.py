"""Every query with a SQL statement of its result gives the same rows as DuckDB on the same tables."""

import os

import pytest

from hourlypanel import sql
from hourlypanel.jobs import ingest, modeling, panel, reports, streams

import oracle

QUERIES = {
    "raw_status_to_hourly_silver": ingest.raw_status_to_hourly_silver,
    "status_file_manifest": ingest.status_file_manifest,
    "status_hourly_rollup_all_files": ingest.status_hourly_rollup_all_files,
    "stream_status_to_hourly": streams.stream_status_to_hourly,
    "conform_parts_schema": ingest.conform_parts_schema,
    "readings_to_long_table": ingest.readings_to_long_table,
    "readings_source_summary": ingest.readings_source_summary,
    "feed_snapshot_catalog": ingest.feed_snapshot_catalog,
    "feed_status_rows": ingest.feed_status_rows,
    "feed_station_directory": ingest.feed_station_directory,
    "search_station_names": ingest.search_station_names,
    "feed_status_quarantine": ingest.feed_status_quarantine,
    "stream_latest_station_status": streams.stream_latest_station_status,
    "readings_to_hourly_weather": ingest.readings_to_hourly_weather,
    "empty_full_episodes": ingest.empty_full_episodes,
    "station_directory_history": ingest.station_directory_history,
    "bike_flows_by_hour": ingest.bike_flows_by_hour,
    "monthly_station_report": ingest.monthly_station_report,
    "calendar_source_summary": ingest.calendar_source_summary,
    "weather_payloads_to_hourly": ingest.weather_payloads_to_hourly,
    "holiday_dates_from_calendar": ingest.holiday_dates_from_calendar,
    "calendar_files_to_events": ingest.calendar_files_to_events,
    "calendar_events_by_scope": ingest.calendar_events_by_scope,
    "dedup_first": reports.dedup_first_global,
    "dedup_first_per_part": reports.dedup_first_per_part,
    "dedup_avg_max": reports.dedup_avg_max_parts,
    "dedup_any_nonnull": reports.dedup_any_nonnull,
    "dedup_weighted": reports.dedup_weighted_parts,
    "build_gold_parts": panel.build_gold_parts,
    "rebuild_gold_route_avg": panel.rebuild_gold_route_avg,
    "finalize_gold": panel.finalize_gold,
    "incremental_gold_upsert": panel.incremental_gold_upsert,
    "gold_plus_holidays": panel.gold_plus_holidays,
    "build_bi_table": panel.build_bi_table,
    "build_feature_table": panel.build_feature_table,
    "duplicate_report": reports.duplicate_report,
    "surplus_row_count": reports.surplus_row_count,
    "repeated_key_count": reports.repeated_key_count,
    "clip_audit_by_part": reports.clip_audit_by_part,
    "rule_violations": reports.rule_violations,
    "capacity_check": reports.capacity_check,
    "occupancy_by_station": reports.occupancy_by_station,
    "table_profile": reports.table_profile,
    "holiday_totals": reports.holiday_totals,
    "flag_rates": reports.flag_rates,
    "lag_completeness": reports.lag_completeness,
    "station_coverage": reports.station_coverage,
    "coverage_ecdf": reports.coverage_ecdf,
    "coverage_extremes": reports.coverage_extremes,
    "coverage_tags_local": reports.coverage_tags_local,
    "coverage_tag_counts": reports.coverage_tag_counts,
    "stations_below_thresholds": reports.stations_below_thresholds,
    "eligible_stations": reports.eligible_stations,
    "eligible_panel_rows": reports.eligible_panel_rows,
    "station_quality": reports.station_quality,
    "mean_by_hour": reports.mean_by_hour,
    "mean_by_weekday": reports.mean_by_weekday,
    "mean_by_month": reports.mean_by_month,
    "weekly_heatmap": reports.weekly_heatmap,
    "holiday_effect_by_hour": reports.holiday_effect_by_hour,
    "rain_binned_mean": reports.rain_binned_mean,
    "bikes_unit_histogram": reports.bikes_unit_histogram,
    "measure_percentiles": reports.measure_percentiles,
    "describe_measures": reports.describe_measures,
    "pearson_correlations": reports.pearson_correlations,
    "top_correlations_with_bikes": reports.top_correlations_with_bikes,
    "station_rows_histogram": reports.station_rows_histogram,
    "most_variable_stations": reports.most_variable_stations,
    "stats_by_holiday_scope": reports.stats_by_holiday_scope,
    "box_stats_by_flag": reports.box_stats_by_flag,
    "holiday_listing": reports.holiday_listing,
    "top_holiday_scopes": reports.top_holiday_scopes,
    "flagship_holiday_hour_profile": reports.flagship_holiday_hour_profile,
    "hash_sample": reports.hash_sample,
    "split_time_quantile": modeling.split_time_quantile,
    "split_time_index": modeling.split_time_index,
    "split_fixed_cut": modeling.split_fixed_cut,
    "split_by_position": modeling.split_by_position,
    "split_random_hash": modeling.split_random_hash,
    "training_medians": modeling.training_medians,
    "one_hot_scope": modeling.one_hot_scope,
    "naive_baseline_errors": modeling.naive_baseline_errors,
}

# The small scale checks every statement; the odd tables (nulls, repeats, repeated keys) and a
# larger scale check the panel chain, where holidays and clock changes occur.
CASES = [("sf0.01", name) for name in QUERIES if name != "incremental_gold_upsert"]
CASES += [("sf0.001", "incremental_gold_upsert")]
CASES += [("odd", name) for name in ["finalize_gold", "build_gold_parts", "rebuild_gold_route_avg", "build_bi_table", "build_feature_table", "dedup_weighted",
                                     "dedup_any_nonnull", "duplicate_report", "raw_status_to_hourly_silver",
                                     "status_hourly_rollup_all_files", "calendar_files_to_events",
                                     "weather_payloads_to_hourly", "feed_snapshot_catalog", "feed_status_rows",
                                     "feed_station_directory", "calendar_source_summary", "feed_status_quarantine",
                                     "stream_latest_station_status", "readings_to_hourly_weather", "empty_full_episodes",
                                     "station_directory_history", "bike_flows_by_hour", "monthly_station_report"]]
CASES += [("sf0.1", name) for name in ["gold_plus_holidays", "holiday_listing", "stats_by_holiday_scope",
                                       "raw_status_to_hourly_silver", "box_stats_by_flag"]]


def test_every_statement_has_a_query():
    assert set(sql.STATEMENTS) == set(QUERIES)


@pytest.mark.parametrize("scale,name", CASES)
def test_query_matches_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    want = oracle.duck(data_dir).sql(sql.STATEMENTS[name]).df()
    oracle.assert_same_rows(QUERIES[name](spark, data_dir), want, rel=1e-7, abs_=1e-7)
