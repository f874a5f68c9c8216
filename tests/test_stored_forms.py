"""Written tables equal the pure results, and reruns do not append twice."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from storewatch.plans import jobs
from storewatch.sources import tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_history_rebuild_written_by_day_and_rerun_safe(spark, sf001, tmp_path):
    target = str(tmp_path / "lag_history")
    pure = jobs.lag_history_rebuild(spark, sf001)
    first = jobs.lag_history_rebuild(spark, sf001, target=target)
    assert bag(first) == bag(pure)
    again = jobs.lag_history_rebuild(spark, sf001, target=target)
    assert again.count() == pure.count()
    days = {p.name for p in (tmp_path / "lag_history").iterdir() if p.name.startswith("cut_off")}
    assert len(days) == pure.select(F.to_date("cut_off")).distinct().count()


def test_incremental_history_write_replaces_only_its_days(spark, sf001, tmp_path):
    target = str(tmp_path / "h")
    pure = jobs.lag_history_rebuild(spark, sf001)
    tables.write_lag_history(pure, target)
    one_day = pure.select(F.min(F.to_date("cut_off"))).first()[0]
    day_rows = pure.where(F.to_date("cut_off") == F.lit(one_day))
    tables.write_lag_history(day_rows, target, replace_all=False)
    tables.write_lag_history(day_rows, target, replace_all=False)
    assert bag(tables.read_lag_history(spark, target)) == bag(pure)
    pruned = tables.read_lag_history(spark, target, F.col("cut_off_day") == F.lit(one_day))
    assert bag(pruned) == bag(day_rows)


def test_daily_versions_written_by_load_date(spark, sf001, tmp_path):
    from storewatch.operators.snapshots import POS_COLS
    target = str(tmp_path / "pos")
    pure = jobs.pos_audit_job(spark, sf001)
    tables.write_daily_versions(pure, target, POS_COLS, replace_all=True)
    tables.write_daily_versions(pure, target, POS_COLS)
    back = spark.read.parquet(target).select(*POS_COLS)
    assert bag(back) == bag(pure)


def _scan_lines(df, table):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    return [line for line in plan.splitlines()
            if "FileScan parquet" in line and f"{table}.parquet" in line]


def _scan_line(df, table="lag_history"):
    return _scan_lines(df, table)[0]


def test_read_table_pushes_filters_and_prunes_columns(spark, sf001):
    path = f"{sf001}/lag_history.parquet"
    df = tables.read_table(spark, path, where=F.col("cut_off") >= F.lit("2026-01-20").cast(
        "timestamp_ntz"), columns=["region", "store_code", "cut_off"])
    scan = _scan_line(df)
    assert "GreaterThanOrEqual(cut_off" in scan
    assert "ReadSchema: struct<store_code:string,cut_off:timestamp_ntz,region:string>" in scan


def test_history_scan_reads_only_its_columns(spark, sf001):
    from storewatch.plans import history
    scan = _scan_line(history.history_scan(spark, sf001))
    assert "LessThan(cut_off" in scan and "trx_ts" not in scan and "server_ts" not in scan


def test_page_jobs_push_report_filter_to_the_scan(spark, sf001):
    scans = _scan_lines(jobs.transaction_lag_job(spark, sf001), "captures")
    assert scans and all("In(report, [MSTRAN,MTRAN])" in line for line in scans)
    metadata_only = [line for line in scans if "html" not in line.split("ReadSchema")[1]]
    assert metadata_only, "failed polls are found without reading page source"


def _snapshot(spark, region, feed, hour, stores):
    """Made-up history rows of one snapshot."""
    from storewatch import schemas
    server = dt.datetime(2026, 2, 2, hour)
    return spark.createDataFrame(
        [(s, "G1", feed, None, server, 70, server, region) for s in stores], schemas.LAG_HISTORY)


def test_loading_one_snapshot_leaves_its_neighbours(spark, tmp_path):
    target = str(tmp_path / "h")
    first = _snapshot(spark, "R1", "MTRAN", 7, ["A", "B"])
    second = _snapshot(spark, "R1", "MTRAN", 8, ["A"])
    other = _snapshot(spark, "R2", "MTRAN", 8, ["C"])
    for load in (first, second, other, second):
        tables.write_lag_history(load, target, replace_all=False)
    assert bag(tables.read_lag_history(spark, target)) == bag(first.union(second).union(other))
    again = _snapshot(spark, "R1", "mtran ", 8, ["D"])
    tables.write_lag_history(again, target, replace_all=False)
    assert bag(tables.read_lag_history(spark, target)) == bag(first.union(again).union(other))


def test_a_snapshot_without_rows_empties_its_key(spark, tmp_path):
    target = str(tmp_path / "h")
    only = _snapshot(spark, "R1", "MTRAN", 7, ["A"])
    none = only.limit(0)
    tables.write_lag_history(only, target, replace_all=False)
    tables.write_lag_history(none, target, replace_all=False, replaced=only)
    assert tables.read_lag_history(spark, target).count() == 0
    tables.write_lag_history(only, target, replace_all=False)
    assert bag(tables.read_lag_history(spark, target)) == bag(only)


def test_loading_one_region_leaves_the_others_of_the_day(spark, tmp_path):
    target = str(tmp_path / "v")
    cols = ["store_code", "region", "loaded_at"]
    day = dt.datetime(2026, 2, 2, 9)
    rows = spark.createDataFrame([("A", "R1", day), ("B", "R2", day)],
                                 "store_code string, region string, loaded_at timestamp_ntz")
    tables.write_daily_versions(rows, target, cols)
    newer = rows.where("region = 'R1'").withColumn("store_code", F.lit("Z"))
    tables.write_daily_versions(newer, target, cols)
    got = tables.read_daily_versions(spark, target, cols)
    assert bag(got) == bag(newer.union(rows.where("region = 'R2'")))


def test_append_adds_rows_and_keeps_the_stored_ones(spark, tmp_path):
    target = str(tmp_path / "a")
    rows = _snapshot(spark, "R1", "MTRAN", 7, ["A", "B"])
    tables.append_table(rows, target, partition_by=["region"])
    tables.append_table(rows.where("store_code = 'A'"), target, partition_by=["region"])
    back = tables.read_table(spark, target, schema=rows.schema)
    assert bag(back) == bag(rows.union(rows.where("store_code = 'A'")))


def test_daily_and_snapshot_filters_reach_the_scan(spark, sf001):
    from storewatch.plans import history, versions
    assert "GreaterThanOrEqual(loaded_at" in _scan_line(versions.same_day_versions(spark, sf001),
                                                        "pos_versions")
    scans = _scan_lines(history.history_as_of(spark, sf001), "lag_history")
    assert scans and all("LessThanOrEqual(cut_off" in line for line in scans)


def test_sequence_analyses_scan_the_history_few_times(spark, sf001):
    from storewatch.plans import history, insights
    assert len(_scan_lines(history.lag_transitions(spark, sf001), "lag_history")) <= 2
    assert len(_scan_lines(insights.lag_recurrence_model(spark, sf001), "lag_history")) <= 5
