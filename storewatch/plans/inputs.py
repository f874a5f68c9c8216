"""Shared loading of the input tables and the single parse of captured pages."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewatch.operators.grid import parse_captures
from storewatch.sources.specs import ReportSpec, collect_specs
from storewatch.sources.tables import load_table


class Inputs:
    """The tables of one folder, with report specs read once per job."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.base_dir, name)

    @cached_property
    def specs(self) -> dict[str, ReportSpec]:
        return collect_specs(self.table("report_specs"))

    def captures(self, reports=None) -> DataFrame:
        caps = self.table("captures")
        if reports is not None:
            caps = caps.where(F.col("report").isin(*reports))
        return caps

    def parsed(self, reports=None) -> DataFrame:
        """Captures of the given reports (all when None), parsed once, deduplicated."""
        return parse_captures(self.captures(reports), self.specs)
