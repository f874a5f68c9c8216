"""Column -> Column helpers. All run inside the JVM (no Python UDFs)."""

from storewatch.functions.text import (
    clean_text, clean_cells, norm_feed, is_int_text, parse_int, is_ts_text, parse_ts, ts_cell_ok,
)
from storewatch.functions.times import (
    snapshot_stamp, cut_off_key, loaded_on, retention_horizon, time_of_day_seconds,
)
