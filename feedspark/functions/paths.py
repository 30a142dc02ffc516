"""Column functions over feed file names, paths and transfer times.

All are native expressions and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker that precedes the transfer time in a feed file name, and the
# wall-clock pattern of the time that follows it.
TRANSFER_MARKER = "_TfrDt_"
TRANSFER_PATTERN = "yyyy-MM-dd-HH.mm.ss.SSS"
TRANSFER_TOKEN_LENGTH = 23
TRANSFER_TOKEN_REGEX = r"^\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2}\.\d{3}$"

# Zone of the transfer times in file names (US Central, with daylight saving).
SOURCE_TIME_ZONE = "America/Chicago"

PARTITION_KEY = "partn_key_yr_hr"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_token(uri) -> Column:
    """The 23 characters after the first ``_TfrDt_`` (fewer at the end); NULL without it.

    Cutting at 23 characters keeps milliseconds and drops microseconds.
    """
    uri = _c(uri)
    pos = F.locate(TRANSFER_MARKER, uri)
    return F.when(
        pos > 0,
        uri.substr(pos + F.lit(len(TRANSFER_MARKER)), F.lit(TRANSFER_TOKEN_LENGTH)),
    )


def token_is_well_formed(token) -> Column:
    """True when the token has the exact ``yyyy-MM-dd-HH.mm.ss.SSS`` shape."""
    return _c(token).rlike(TRANSFER_TOKEN_REGEX)


def parse_transfer_time(token) -> Column:
    """Parse a token as a wall-clock ``timestamp_ntz``; NULL when malformed or impossible."""
    t = _c(token)
    value = F.try_make_timestamp_ntz(
        t.substr(1, 4).try_cast("int"),
        t.substr(6, 2).try_cast("int"),
        t.substr(9, 2).try_cast("int"),
        t.substr(12, 2).try_cast("int"),
        t.substr(15, 2).try_cast("int"),
        t.substr(18, 6).try_cast(T.DecimalType(16, 6)),
    )
    return F.when(token_is_well_formed(t), value)


def transfer_time_valid(token) -> Column:
    """NULL tokens are valid (no time given); non-null ones must parse."""
    t = _c(token)
    return t.isNull() | parse_transfer_time(t).isNotNull()


def central_to_utc(wall_clock, zone: str = SOURCE_TIME_ZONE) -> Column:
    """Read a ``timestamp_ntz`` wall clock in ``zone`` (with DST) and give UTC wall clock.

    A time in the spring-forward gap is read as standard time; a repeated
    autumn hour takes the earlier (daylight) offset.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _c(wall_clock))


def utc_wall_clock_to_instant(utc_ntz) -> Column:
    """The ``timestamp`` instant whose UTC clock reading is the given ``timestamp_ntz``."""
    text = F.date_format(_c(utc_ntz), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.try_to_timestamp(
        F.concat(text, F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS VV")
    )


def arrival_instant(uri, zone: str = SOURCE_TIME_ZONE) -> Column:
    """File arrival instant from a file URI: token, parsed, read in ``zone``."""
    return utc_wall_clock_to_instant(central_to_utc(parse_transfer_time(name_token(uri)), zone))


def partition_dir_value(uri, key: str = PARTITION_KEY) -> Column:
    """Text after ``<key>=`` in a path, up to the next ``/``; NULL when absent."""
    uri = _c(uri)
    marker = f"{key}="
    pos = F.locate(marker, uri)
    rest = uri.substr(pos + F.lit(len(marker)), F.lit(1 << 30))
    return F.when(pos > 0, F.substring_index(rest, "/", 1))


def partition_value(partition_path) -> Column:
    """Partition number of a ``key=value`` directory.

    The long after ``=`` when there is exactly one ``=`` and the value is an
    integer; 0 when there is no ``=`` or nothing after it; NULL otherwise
    (for example a two-level path).
    """
    p = _c(partition_path)
    equals = F.length(p) - F.length(F.replace(p, F.lit("="), F.lit("")))
    value = F.substring_index(p, "=", -1)
    return (
        F.when(p.isNull(), F.lit(None).cast("long"))
        .when(equals == 0, F.lit(0).cast("long"))
        .when((equals == 1) & (value == ""), F.lit(0).cast("long"))
        .when(equals == 1, value.try_cast("long"))
    )


def partition_path(root, value, key: str = PARTITION_KEY) -> Column:
    """``<root>/<key>=<value>``; NULL when either part is NULL."""
    return F.concat(_c(root), F.lit(f"/{key}="), _c(value).cast("string"))


def replace_first(path, old: str, new: str) -> Column:
    """Replace the first occurrence of ``old`` in ``path``; unchanged when absent."""
    p = _c(path)
    pos = F.locate(old, p)
    return F.when(
        pos > 0,
        F.concat(
            p.substr(F.lit(1), pos - F.lit(1)),
            F.lit(new),
            p.substr(pos + F.lit(len(old)), F.lit(1 << 30)),
        ),
    ).otherwise(p)


def error_zone_path(path) -> Column:
    """Landing path to error-zone path: the first ``/in/`` becomes ``/error/``."""
    return replace_first(path, "/in/", "/error/")


def recon_zone_path(path) -> Column:
    """Landing path to recon-zone path: the first ``/in/`` becomes ``/recon/``."""
    return replace_first(path, "/in/", "/recon/")


def join_path(*parts) -> Column:
    """Join path parts with one ``/``; NULL when any part is NULL."""
    cols = [_c(p) for p in parts]
    out = cols[0]
    for c in cols[1:]:
        out = F.concat(F.regexp_replace(out, "/+$", ""), F.lit("/"), F.regexp_replace(c, "^/+", ""))
    return out


def file_name(uri) -> Column:
    """Last path element of a URI."""
    return F.substring_index(_c(uri), "/", -1)


def parent_path(uri) -> Column:
    """A URI without its last ``/`` and file name."""
    u = _c(uri)
    return u.substr(F.lit(1), F.length(u) - F.length(file_name(u)) - F.lit(1))
