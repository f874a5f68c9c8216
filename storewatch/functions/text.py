"""Text cleaning and strict parsing of portal cell text.

Every scraped value is text. These helpers decide what a cell means:
`clean_text` strips white space the way the portal's readers do, and the
`is_*` / `parse_*` pairs accept exactly one spelling of a number or a time, so
that a cell such as '12.5', '1,204' or '00-00-0000 00:00:00' is rejected rather
than guessed at.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a cell. Java's `\s` under (?U) covers the
# Unicode White_Space property (tab, newline, U+00A0, U+2000-U+200A, U+3000 ...);
# U+001C-U+001F are added because they count as white space when stripping too.
_EDGE_SPACE = r"(?U)\A[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"

# The portal's time format, yyyy-MM-dd HH:mm:ss, and a decimal integer.
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_INT_PATTERN = r"^[+-]?[0-9]+$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Strip Unicode white space from both ends; inner white space stays."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_cells(c) -> Column:
    """Apply `clean_text` to every element of an array<string>."""
    return F.transform(_col(c), lambda x: F.regexp_replace(x, _EDGE_SPACE, ""))


def norm_feed(c) -> Column:
    """Feed name as compared across tables: stripped and upper-cased."""
    return F.upper(clean_text(c))




def is_int_text(c) -> Column:
    """True when the text is an optionally signed decimal integer fitting int."""
    c = _col(c)
    return F.coalesce(c.rlike(_INT_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def parse_int(c) -> Column:
    """The int value of an integer cell, else null ('12.5', '1,204', '' are null)."""
    c = _col(c)
    return F.when(c.rlike(_INT_PATTERN), c.try_cast("int"))


def is_ts_text(c) -> Column:
    """True when the text is a real time written as yyyy-MM-dd HH:mm:ss."""
    c = _col(c)
    return F.coalesce(
        c.rlike(_TS_PATTERN) & c.try_cast("timestamp_ntz").isNotNull(), F.lit(False)
    )


def parse_ts(c) -> Column:
    """TIMESTAMP_NTZ of a yyyy-MM-dd HH:mm:ss cell, else null. Zone independent."""
    c = _col(c)
    return F.when(c.rlike(_TS_PATTERN), c.try_cast("timestamp_ntz"))


def ts_cell_ok(c) -> Column:
    """A time cell can be stored when it is blank (stored as null) or a valid time."""
    c = _col(c)
    return F.coalesce(c == F.lit(""), F.lit(False)) | is_ts_text(c)
