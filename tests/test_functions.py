"""Column helpers: white space, strict numbers and times, stamps and horizons."""

import datetime as dt

from storewatch.functions import text, times


def test_jvm_strip_matches_python_strip_on_every_bmp_character(spark):
    chars = [chr(c) for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(ch + "a" + ch,) for ch in chars], "s string")
    got = [r[0] for r in df.select(text.clean_text("s")).collect()]
    want = [(ch + "a" + ch).strip() for ch in chars]
    assert got == want


def test_strict_integer_and_time_parsing(spark):
    cells = ["12", "+7", "-3", "007", "12.5", "1,204", "", "abc", "2147483648", " 1"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [(r[0], r[1]) for r in df.select(text.is_int_text("c"), text.parse_int("c")).collect()]
    assert got == [(True, 12), (True, 7), (True, -3), (True, 7), (False, None), (False, None),
                   (False, None), (False, None), (False, None), (False, None)]
    stamps = ["2026-02-03 09:56:45", "1900-01-01 00:00:00", "00-00-0000 00:00:00",
              "2026-02-30 10:00:00", "2026-02-03T09:56:45", "2026-2-3 09:56:45", ""]
    ts = spark.createDataFrame([(c,) for c in stamps], "c string").select(
        text.parse_ts("c").alias("t"), text.ts_cell_ok("c").alias("ok")).collect()
    assert [r["t"] for r in ts] == [dt.datetime(2026, 2, 3, 9, 56, 45), dt.datetime(1900, 1, 1),
                                    None, None, None, None, None]
    assert [r["ok"] for r in ts] == [True, True, False, False, False, False, True]


def test_stamps_and_horizon(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 3, 10, 0, 22),)], "t timestamp_ntz")
    r = df.select(times.snapshot_stamp("t"), times.cut_off_key("t"),
                  times.retention_horizon("2026-02-15 00:00:00", 30).alias("h"),
                  times.loaded_on("t", "2026-02-03 23:59:59").alias("same")).first()
    assert tuple(r) == ("2026-02-03 10:00:22", "20260203100022", dt.datetime(2026, 1, 16),
                        True)


def test_times_without_zone_do_not_depend_on_the_session_zone(spark):
    from storewatch.functions.times import cut_off_key, hour_start, retention_horizon, snapshot_stamp

    at = "2026-03-08 02:30:00"  # skipped by clocks in New York
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = spark.sql(f"select timestamp_ntz'{at}' as t").select(
                snapshot_stamp("t"), cut_off_key("t"), hour_start("t").cast("string"),
                retention_horizon(at, 0).cast("string")).first()
            assert tuple(row) == (at, "20260308023000", "2026-03-08 02:00:00", at)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
