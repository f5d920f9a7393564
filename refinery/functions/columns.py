"""Column expressions used by the cleaning and loading jobs; all are built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1
_WHITESPACE_ONLY = r"^[ \t\r\n]*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove ``names`` and keep the order of the other columns.

    Unlike ``DataFrame.drop``, a name that is not an exact (case-sensitive) column name is an
    error, so a renamed input cannot silently keep a column that should have gone.
    """
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are not in the table: {missing}")
    gone = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])


def derive(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append computed columns, replacing a column of the same name in place."""
    return df.withColumns(dict(columns))


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact, case-sensitive dictionary lookup; unmapped and NULL values give NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col_of(c)) if pairs else F.lit(None).cast("string")


def bin_label(c: str | Column, start: int = 0, stop: int = 100, width: int = 5) -> Column:
    """Label of the left-closed bin of ``width`` holding the value, e.g. ``"30-34"``.

    Values below ``start``, at or above ``stop``, NaN and NULL give NULL. Labels name the first
    and last whole number of the bin.
    """
    x = col_of(c).cast("double")
    lo = (F.floor((x - F.lit(start)) / F.lit(width)) * F.lit(width) + F.lit(start)).cast("long")
    inside = x.isNotNull() & ~F.isnan(x) & (x >= F.lit(start)) & (x < F.lit(stop))
    return F.when(inside, F.concat_ws("-", lo.cast("string"), (lo + F.lit(width - 1)).cast("string")))


def is_blank(c: str | Column) -> Column:
    """True for strings that are empty or hold only spaces, tabs, carriage returns and line feeds."""
    return col_of(c).rlike(_WHITESPACE_ONLY)


def longer_than(c: str | Column, n: int) -> Column:
    """True when a string holds more than ``n`` characters (NULL never fails)."""
    return F.coalesce(F.char_length(col_of(c)) > F.lit(n), F.lit(False))


def is_int32_text(c: str | Column) -> Column:
    """True when the text is an optionally signed run of ASCII digits within the 32-bit range."""
    x = col_of(c)
    return F.coalesce(x.rlike(r"^[+-]?[0-9]+\z") & x.try_cast("int").isNotNull(), F.lit(False))


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number such as ``-12``, ``4626.11`` or ``.5``."""
    return F.coalesce(col_of(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), F.lit(False))


def parse_strict(c: str | Column, pattern: str, fmt: str) -> Column:
    """Timestamp of a text that matches ``pattern`` (fixed-width digits) and is a real time in
    ``fmt``; NULL otherwise. The regex keeps the widths exact, the parser checks the calendar."""
    x = col_of(c)
    return F.when(x.rlike(pattern), F.try_to_timestamp(x, F.lit(fmt)))


def us_date(c: str | Column) -> Column:
    """Date written ``MM/dd/yyyy`` with two-digit month and day and a four-digit year."""
    return parse_strict(c, r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy")


def clock_time(c: str | Column) -> Column:
    """Time of day written ``HH:mm``, hour 00-23, minute 00-59, as a timestamp on 1970-01-01."""
    return parse_strict(c, r"^[0-9]{2}:[0-9]{2}$", "HH:mm")


def iso_datetime(c: str | Column) -> Column:
    """A real 24-hour time written ``yyyy-MM-dd HH:mm:ss``."""
    return parse_strict(c, r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss")


def combine_date_time(date_text: str | Column, time_text: str | Column) -> Column:
    """Zone-less timestamp of a ``MM/dd/yyyy`` date and an ``HH:mm`` time; NULL if either is
    NULL or invalid."""
    d = col_of(date_text)
    t = col_of(time_text)
    ok = us_date(d).isNotNull() & clock_time(t).isNotNull()
    # ISO text is read as it stands, while a zoned time would move out of the hour that summer time skips
    iso = F.concat(F.substring(d, 7, 4), F.lit("-"), F.substring(d, 1, 2), F.lit("-"), F.substring(d, 4, 2), F.lit(" "), t, F.lit(":00"))
    return F.when(ok, iso.try_cast("timestamp_ntz"))


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Date, ``HH:mm:ss`` time, year and English weekday name of a timestamp, in no time zone."""
    t = col_of(ts)
    return {
        "date": F.to_date(t),
        "time": F.substring(t.cast("string"), 12, 8),
        "year": F.year(t).cast("int"),
        "weekday": F.date_format(F.to_date(t), "EEEE"),
    }


def point_wkt(lon: str | Column, lat: str | Column) -> Column:
    """``POINT (lon lat)`` with seven decimals each; NULL when either is NULL, NaN or out of range."""
    x, y = col_of(lon), col_of(lat)
    valid = (x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
             & x.between(-180.0, 180.0) & y.between(-90.0, 90.0))
    return F.when(valid, F.format_string("POINT (%.7f %.7f)", x, y))


def null_tokens(c: str | Column, tokens: Iterable[str]) -> Column:
    """NULL where the whole value is one of ``tokens``, else the value."""
    x = col_of(c)
    return F.when(~x.isin(list(tokens)) | x.isNull(), x)
