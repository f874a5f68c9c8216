"""Explicit schemas of every table the pipeline reads or writes.

All timestamps are TIMESTAMP_NTZ: the portal shows local wall time with no
zone, and nothing here converts between zones.
"""

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_I = T.IntegerType()
_L = T.LongType()


def _struct(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


CAPTURES = _struct(
    ("capture_id", _L), ("report", _S), ("cut_off", _TS), ("captured_at", _TS),
    ("html", _S), ("dialog_text", _S), ("error", _S), ("region", _S),
)

REPORT_SPECS = _struct(
    ("report", _S), ("grid_id", _S), ("cell_count", _I), ("failing_status", _S),
    ("dialog_all_clear", T.BooleanType()), ("target", _S),
)

LAG_STAGING = _struct(
    ("store_code", _S), ("warehouse_code", _S), ("feed", _S), ("trx_ts", _TS),
    ("server_ts", _TS), ("lag_minutes", _I), ("status", _S), ("region", _S),
)

LAG_HISTORY = _struct(
    ("store_code", _S), ("warehouse_code", _S), ("feed", _S), ("trx_ts", _TS),
    ("server_ts", _TS), ("lag_minutes", _I), ("cut_off", _TS), ("region", _S),
)

POS_VERSIONS = _struct(
    ("store_code", _S), ("store_name", _S), ("store_ip", _S), ("branch_code", _S),
    ("program", _S), ("version", _S), ("built_at", _TS), ("status", _S),
    ("description", _S), ("company", _S), ("reported_at", _TS), ("remark", _S),
    ("loaded_at", _TS), ("region", _S),
)

KIOSK_VERSIONS = _struct(
    ("program", _S), ("version", _S), ("built_at", _TS), ("store_code", _S),
    ("status", _S), ("remark", _S), ("updated_at", _TS), ("updated_by", _S),
    ("connection", _S), ("warehouse_code", _S), ("company", _S), ("description", _S),
    ("loaded_at", _TS), ("region", _S),
)

CHECK_MARKERS = _struct(
    ("device", _S), ("loaded_at", _TS), ("note", _S), ("status", _S), ("region", _S),
)

# Cell layout of each report grid: output column and its type, in cell order.
LAG_CELLS = [
    ("store_code", "text"), ("warehouse_code", "text"), ("feed", "text"),
    ("trx_ts", "ts"), ("server_ts", "ts"), ("lag_minutes", "int"), ("status", "text"),
]
POS_CELLS = [
    ("store_code", "text"), ("store_name", "text"), ("store_ip", "text"),
    ("branch_code", "text"), ("program", "text"), ("version", "text"),
    ("built_at", "ts"), ("status", "text"), ("description", "text"),
    ("company", "text"), ("reported_at", "ts"), ("remark", "text"),
]
KIOSK_CELLS = [
    ("program", "text"), ("version", "text"), ("built_at", "ts"), ("store_code", "text"),
    ("status", "text"), ("remark", "text"), ("updated_at", "ts"), ("updated_by", "text"),
    ("connection", "text"), ("warehouse_code", "text"), ("company", "text"),
    ("description", "text"),
]

TABLE_SCHEMAS = {
    "captures": CAPTURES,
    "report_specs": REPORT_SPECS,
    "lag_staging": LAG_STAGING,
    "lag_history": LAG_HISTORY,
    "pos_versions": POS_VERSIONS,
    "kiosk_versions": KIOSK_VERSIONS,
    "check_markers": CHECK_MARKERS,
}

LAG_REPORTS = ("MTRAN", "MSTRAN", "STOCKOL")
TRANSACTION_REPORTS = ("MTRAN", "MSTRAN")
VERSION_REPORTS = ("POS", "KIOSK")
DEVICE_OF_REPORT = {"POS": "pos", "KIOSK": "kiosk"}
