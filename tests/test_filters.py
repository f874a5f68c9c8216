"""Exception, region, program and collection-window filters with parameters."""

from collections import Counter

from pyspark.sql import functions as F

from storewatch.operators import filters
from storewatch.plans import versions
from storewatch.plans.inputs import Inputs
from tests import cases


def test_lag_exceptions_feed_and_regions(spark):
    staging = cases.frames(spark)["lag_staging"].union(
        spark.createDataFrame([(" T9", "G", "MTRAN", None, None, 1, " nok\t", "R1"),
                               ("T8", "G", "MTRAN", None, None, 1, "OK", "R1")],
                              cases.schemas.LAG_STAGING))
    assert filters.lag_exceptions(staging).count() == 5
    assert filters.lag_exceptions(staging, "mstran").count() == 1
    assert filters.lag_exceptions(staging, None, ["R2"]).count() == 1
    assert filters.lag_exceptions(staging, "MTRAN", ["R1"]).count() == 2


def test_version_exceptions_case_and_lists(spark, sf001):
    rows = versions.version_exception_filter(spark, sf001)
    statuses = {r[0] for r in rows.select("status").distinct().collect()}
    assert statuses and all(s.strip().upper() == "TIDAK OK" for s in statuses)
    program = rows.first()["program"]
    only = versions.version_exception_filter(spark, sf001, regions=["R001"], programs=[program])
    assert only.count() == rows.where(F.col("program") == program).count()
    assert versions.version_exception_filter(spark, sf001, regions=["nowhere"]).count() == 0


def test_collection_window_edges(spark):
    import datetime as dt
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 2, 2, 6, 59, 59)), (2, dt.datetime(2026, 2, 2, 7, 0, 0)),
         (3, dt.datetime(2026, 2, 2, 16, 59, 59)), (4, dt.datetime(2026, 2, 2, 17, 0, 0))],
        "capture_id long, captured_at timestamp_ntz")
    kept = [r[0] for r in filters.in_collection_window(df).orderBy("capture_id").collect()]
    assert kept == [2, 3]
    evening = filters.in_collection_window(df, start="16:00", end="21:00")
    assert [r[0] for r in evening.orderBy("capture_id").collect()] == [3, 4]


def test_history_scan_all_feeds(spark, sf001):
    from storewatch.plans import history
    everything = history.history_scan(spark, sf001, feed=None)
    h = Inputs(spark, sf001).table("lag_history")
    want = h.where((F.col("cut_off") >= "2026-01-05") & (F.col("cut_off") < "2026-01-12"))
    assert Counter(map(tuple, everything.collect())) == Counter(
        map(tuple, want.select(*everything.columns).collect()))


def test_kiosk_connection_flaps_hand_built(spark, tmp_path):
    import datetime as dt
    from storewatch import schemas
    from storewatch.plans import sql as reference

    def row(store, day, conn, program="KIOSKAPP.EXE"):
        return (program, "1.0", None, store, "TIDAK OK", "", None, "EDP", conn, "G1", "KN",
                "d", dt.datetime(2026, 2, day, 9, 0), "R1")
    # Made-up kiosk rows: Mon 2 Feb to Tue 10 Feb 2026.
    rows = [row("T1", 2, "ONLINE"), row("T1", 3, "OFFLINE"), row("T1", 4, "ONLINE"),
            row("T1", 4, " offline\t", "OTHER.EXE"), row("T1", 5, ""), row("T1", 9, "online"),
            row("T2", 2, "ONLINE"), row("T2", 10, "ONLINE")]
    folder = str(tmp_path)
    spark.createDataFrame(rows, schemas.KIOSK_VERSIONS).write.parquet(
        f"{folder}/kiosk_versions.parquet")
    for name, schema in (("pos_versions", schemas.POS_VERSIONS),
                         ("lag_history", schemas.LAG_HISTORY)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    got = versions.kiosk_connection_flaps(spark, folder)
    assert sorted(map(tuple, got.collect())) == [
        ("R1", "T1", dt.date(2026, 2, 2), 1, 3, 2), ("R1", "T1", dt.date(2026, 2, 9), 1, 1, 0)]
    import duckdb
    con = duckdb.connect()
    con.execute("CREATE VIEW kiosk_versions AS SELECT * FROM "
                f"read_parquet('{folder}/kiosk_versions.parquet/*.parquet')")
    want = sorted(con.execute(reference.load("kiosk_connection_flaps")).fetchall())
    assert want == sorted(map(tuple, got.collect()))


def test_region_reaches_the_scan(spark, odd, capfd):
    import os

    from storewatch.operators.filters import lag_exceptions

    staging = spark.read.parquet(os.path.join(odd, "lag_staging.parquet"))
    lag_exceptions(staging, regions=["R001"]).explain("formatted")
    pushed = [line for line in capfd.readouterr().out.splitlines() if "PushedFilters" in line]
    assert "R001" in pushed[0]
