"""End-to-end jobs over a folder of tables.

Every public function here takes `(spark, base_dir, **options)`, reads the
tables it needs from `base_dir` (one `<name>.parquet` per table) and returns
the resulting DataFrame without collecting it.
"""
