"""storewatch: a PySpark pipeline for monitoring a fleet of retail stores.

Captured report pages (one row per poll of a regional portal) are turned into
typed rows; malformed rows are set aside with a reason; the results are kept
as tables: lagging data feeds (staging and a cut-off history), daily till and
kiosk software-version exceptions, all-clear markers, error events and alerts.

Layout:
    functions/  Column -> Column helpers (text cleaning, strict parsing, times)
    sources/    table reads and writes (Parquet, JDBC), report specs
    operators/  DataFrame -> DataFrame building blocks and analyses
    plans/      end-to-end jobs that take a folder of tables and return a result
    streaming/  the capture stream ingest that keeps every table current
"""

__version__ = "0.1.0"
