"""The batch pipeline end to end, writing every layer with its checks.

    python -m hourlypanel.jobs.pipeline --data <landed tables> --out <output folder>

Layers: hourly silver from the raw exports (with a file manifest), the weather dimension
(one output per year), weather-network readings in order, per-part gold and what a dedup inside
parts would drop, the older gold route, the final gold (range audit, uniqueness check, by month),
gold plus holidays, the dashboard table with its profile, the feature table (uniqueness and target
checks), a gold sample written once and a stratified sample in shuffled order, the station quality
table (Parquet and CSV), the ridge model with metrics and segment errors, and the boosted model with
the monitoring table of the last 90 days.

Each run writes to a new folder below the output folder, so a second run replaces and repeats nothing.
With ``--calendar-files`` or ``--feed-files`` it first adds new files of those folders to the landed tables.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlypanel import sinks
from hourlypanel.jobs import ingest, inputs, landing, modeling, panel, reports
from hourlypanel.operators import rollup, sampling
from hourlypanel.plans import gold as layers
from hourlypanel.schemas import KEYS, PARTS, TARGET
from hourlypanel.session import build_session, checkpoint_root, use_utc, work_dir
from hourlypanel.sources.parts import read_status_csv

READING_ORDER = ["codi_estacio", "codi_variable", "data"]


def run(spark: SparkSession, data_dir: str, out: str, train_models: bool = True) -> dict:
    """Write all layers to a new folder below ``out``; return its path and the results of the checks."""
    use_utc(spark)
    checkpoint_root(spark)
    to = f"{out.rstrip('/')}/{work_dir(spark, 'run').rsplit('/', 1)[1]}"
    summary = {"path": to}
    silver = ingest.raw_status_to_hourly_silver(spark, data_dir)
    sinks.write_partitioned(silver, f"{to}/silver_hourly", "part_month")
    sinks.write_table(ingest.status_file_manifest(spark, data_dir), f"{to}/status_manifest")
    sinks.write_monthly(inputs.weather(spark, data_dir), f"{to}/weather_hourly", fmt="yyyy", name="year")
    sinks.write_sorted(ingest.readings_to_long_table(spark, data_dir), f"{to}/weather_readings", READING_ORDER)
    sinks.write_partitioned(inputs.gold_parts(spark, data_dir), f"{to}/gold_parts", "part_month")
    sinks.write_table(reports.dedup_rows_per_part(spark, data_dir), f"{to}/dedup_rows_per_part")
    older = panel.rebuild_gold_route_avg(spark, data_dir).checkpoint()
    sinks.assert_unique(older, KEYS, "gold of the older route")
    sinks.write_sorted(older, f"{to}/gold_route_avg", KEYS)

    sinks.write_table(reports.clip_audit_by_part(spark, data_dir), f"{to}/gold_range_audit")
    summary["range_audit"] = inputs.gold_layer(spark, data_dir).audit().first().asDict()
    sinks.write_monthly(inputs.gold(spark, data_dir), f"{to}/gold")  # its keys were checked when the layer was written
    gold_plus = inputs.gold_plus(spark, data_dir)
    sinks.write_table(gold_plus, f"{to}/gold_plus")
    summary["gold_plus_scopes"] = {r["holiday_scope"] or "null": r["count"]
                                   for r in gold_plus.groupBy("holiday_scope").count().collect()}
    sinks.write_table(inputs.bi(spark, data_dir), f"{to}/bi")
    summary["bi_profile"] = {k: str(v) for k, v in reports.table_profile(spark, data_dir).first().asDict().items()}
    features = inputs.features(spark, data_dir)
    sinks.assert_unique(features, KEYS, "features")
    if features.where(F.col(TARGET).isNull()).limit(1).count():
        raise ValueError("features: a target is null")
    sinks.write_sorted(features, f"{to}/features", KEYS)
    sinks.write_once(reports.random_sample(spark, data_dir), f"{out.rstrip('/')}/sample_gold")
    sinks.write_table(sampling.shuffled(reports.stratified_holiday_sample(spark, data_dir)), f"{to}/sample_stratified")
    sinks.write_csv(reports.station_quality(spark, data_dir), f"{to}/station_quality_csv")
    sinks.write_table(reports.station_quality(spark, data_dir), f"{to}/station_quality")

    if train_models:
        sinks.write_table(modeling.ridge_metrics(spark, data_dir), f"{to}/ridge_metrics")
        sinks.write_csv(modeling.segment_errors(spark, data_dir), f"{to}/ridge_segment_errors_csv")
        sinks.write_table(modeling.train_boosted_forecast(spark, data_dir), f"{to}/boosted_metrics")
        sinks.write_table(modeling.enrich_predictions(spark, data_dir), f"{to}/monitoring")
    return summary


def exports_to_dashboard(spark: SparkSession, exports: str, data_dir: str, out: str) -> DataFrame:
    """The dashboard table built from a folder of monthly CSV exports, every layer written below ``out``.

    The hourly table of the exports takes the place of the landed monthly parts; weather and calendar files come
    from ``data_dir``. Exports without report times are skipped, as the manifest ``out/manifest`` records.
    """
    use_utc(spark)
    exported = read_status_csv(spark, exports)
    sinks.write_table(rollup.file_manifest(exported), f"{out}/manifest")
    sinks.write_partitioned(rollup.hourly_rollup(exported), f"{out}/hourly", "part_month")
    hourly = spark.read.schema(PARTS).parquet(f"{out}/hourly")
    gold = layers.finalize_gold(hourly, inputs.weather(spark, data_dir), inputs.holiday_dates(spark, data_dir))
    sinks.write_table(gold, f"{out}/gold")
    gold_plus = layers.gold_plus_holidays(spark.read.parquet(f"{out}/gold"), inputs.holiday_dimension(spark))
    sinks.write_table(layers.build_bi_table(gold_plus), f"{out}/dashboard")
    dashboard = spark.read.parquet(f"{out}/dashboard")
    sinks.assert_unique(dashboard, KEYS, "dashboard")
    return dashboard


def main() -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--data", required=True, help="folder of landed tables")
    ap.add_argument("--out", required=True, help="output folder")
    ap.add_argument("--calendar-files", help="folder in which calendar files land")
    ap.add_argument("--feed-files", help="folder in which live-feed snapshots land")
    ap.add_argument("--master", default=None)
    ap.add_argument("--no-models", action="store_true")
    args = ap.parse_args()
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    if args.calendar_files:
        landing.land_calendar_files(spark, args.calendar_files, args.data)
    if args.feed_files:
        landing.land_feed_snapshots(spark, args.feed_files, args.data)
    print(json.dumps(run(spark, args.data, args.out, not args.no_models), default=str, indent=1))


if __name__ == "__main__":
    main()
