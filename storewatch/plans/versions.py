"""Jobs over the daily till and kiosk version exceptions and the markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewatch.operators import filters, version_stats
from storewatch.plans.inputs import Inputs


def _tables(spark, base_dir):
    inputs = Inputs(spark, base_dir)
    return inputs.table("pos_versions"), inputs.table("kiosk_versions")


def version_exception_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exception rows, stores and versions per device, region, day and program."""
    return version_stats.version_exception_daily(*_tables(spark, base_dir))


def program_version_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and program: outdated versions still reported, the commonest one."""
    return version_stats.program_version_spread(*_tables(spark, base_dir))


def stores_failing_both_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores whose tills and kiosks both failed the version check the same day."""
    return version_stats.stores_failing_both_devices(*_tables(spark, base_dir))


def repeat_version_offenders(spark: SparkSession, base_dir: str, min_days: int = 3
                             ) -> DataFrame:
    """Store-program pairs failing on `min_days` or more consecutive days."""
    return version_stats.repeat_version_offenders(*_tables(spark, base_dir), min_days)


def all_clear_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device-days with both an all-clear marker and exception rows."""
    inputs = Inputs(spark, base_dir)
    return version_stats.all_clear_conflicts(inputs.table("check_markers"),
                                             *_tables(spark, base_dir))


def marker_pileup(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-clear markers per region, device and day."""
    return version_stats.marker_pileup(Inputs(spark, base_dir).table("check_markers"))


def store_ip_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of the address each store's till reported."""
    return version_stats.store_ip_history(_tables(spark, base_dir)[0])


def stale_builds(spark: SparkSession, base_dir: str, max_days: int = 365) -> DataFrame:
    """Failing tills and kiosks whose build is older than `max_days` at load time."""
    return version_stats.stale_builds(*_tables(spark, base_dir), max_days)


def kiosk_offline_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kiosks whose latest exception rows report them offline."""
    return version_stats.kiosk_offline_latest(_tables(spark, base_dir)[1])


def kiosk_connection_flaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kiosks flipping between ONLINE and OFFLINE, flips per store and week."""
    return version_stats.kiosk_connection_flaps(_tables(spark, base_dir)[1])


def lag_and_version_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores behind on data feeds and failing the till check on the same day."""
    inputs = Inputs(spark, base_dir)
    return version_stats.lag_and_version_overlap(inputs.table("lag_history"),
                                                 inputs.table("pos_versions"))


def same_day_versions(spark: SparkSession, base_dir: str, as_of: str = "2026-01-30 12:00:00"
                      ) -> DataFrame:
    """Till and kiosk exception rows loaded on the calendar day of `as_of`."""
    return version_stats.same_day_versions(*_tables(spark, base_dir), as_of)


def lag_exception_filter(spark: SparkSession, base_dir: str, feed: str | None = "MTRAN",
                         regions=None) -> DataFrame:
    """Staged lag rows with status NOK for a feed (None = all) in chosen regions."""
    return filters.lag_exceptions(Inputs(spark, base_dir).table("lag_staging"), feed, regions)


def version_exception_filter(spark: SparkSession, base_dir: str, regions=None, programs=None
                             ) -> DataFrame:
    """Till and kiosk rows with the not-OK verdict, in chosen regions and programs."""
    pos, kiosk = _tables(spark, base_dir)
    both = version_stats.tag_devices(pos, kiosk, ["region", "store_code", "program", "version",
                                                  "built_at", "status", "loaded_at"])
    return filters.version_exceptions(both, regions, programs)


def outdated_program_lag_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether stores with an outdated program fall behind more often than others, by program."""
    return version_stats.program_lag_risk(Inputs(spark, base_dir).table("lag_history"), *_tables(spark, base_dir))
