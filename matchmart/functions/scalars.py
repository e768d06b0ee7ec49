"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer ids and counts arrive as JSON numbers or as digit strings.
INTEGER_PATTERN = r"^-?[0-9]+$"

# ISO-8601 UTC text: date, 'T', time, up to six fraction digits, then an
# optional 'Z' or '+00:00' suffix that is dropped without shifting.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)?$"
UTC_SUFFIX_PATTERN = r"(Z|\+00:00)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(text: Column | str) -> Column:
    """Integer from JSON number text or a digit string; NULL for NULL or unreadable text."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(T.LongType()))


def is_bad_id(text: Column | str) -> Column:
    """True when a non-NULL value cannot be read as an integer."""
    t = _col(text)
    return t.isNotNull() & parse_id(t).isNull()


def parse_iso_timestamp(text: Column | str) -> Column:
    """Zone-less timestamp from ISO-8601 UTC text; NULL for NULL or any other form.

    The 'Z' or '+00:00' suffix is removed rather than applied, so the wall-clock
    time is kept exactly; fractions keep their microseconds.
    """
    t = _col(text)
    return F.when(
        t.rlike(ISO_UTC_PATTERN),
        F.regexp_replace(t, UTC_SUFFIX_PATTERN, "").try_cast(T.TimestampNTZType()),
    )


def is_bad_timestamp(text: Column | str) -> Column:
    """True when a non-NULL value is not a readable ISO-8601 UTC timestamp."""
    t = _col(text)
    return t.isNotNull() & parse_iso_timestamp(t).isNull()


def stamp_ingested_at(run_ts: dt.datetime | str | None = None) -> Column:
    """The load time of a run as a constant TIMESTAMP_NTZ column.

    ``run_ts`` is the UTC wall-clock time of the run; it defaults to now.  A
    constant keeps every row of one run on the same stamp, whatever the record.
    """
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return timestamp_ntz_literal(run_ts)


def timestamp_ntz_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp constant, independent of the session time zone.

    A Python ``datetime`` given to ``lit`` is read in the session time zone;
    casting its ISO text to TIMESTAMP_NTZ keeps the wall-clock value as is.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def nested_field(parent: Column | str, field: str) -> Column:
    """A field of a nested object; NULL when the parent is missing or NULL."""
    return _col(parent).getField(field)


def array_slot(arr: Column | str, index: int) -> Column:
    """Element ``index`` (0-based) of an array, NULL when the array is shorter or NULL.

    ``get`` never raises on a short array, unlike ``[]`` under ANSI mode.
    """
    return F.get(_col(arr), F.lit(index))


def json_path_or_default(
    record: Column | str, path: str, default, data_type: str = "bigint"
) -> Column:
    """Walk ``path`` (``a.b.c``) through a JSON record given as text.

    Returns ``default`` when a step is missing or is not an object, NULL when
    the leaf is present and JSON null, and otherwise the leaf read as
    ``data_type`` (integers also from digit strings), or NULL if it can't be.
    Keys are case-sensitive; of a repeated key, the last value counts.
    """
    *parents, leaf = path.split(".")
    layout = "map<string,string>"
    for name in reversed(parents):
        layout = f"struct<`{name}`:{layout}>"
    members = F.from_json(_col(record), layout)
    for name in parents:
        members = members.getField(name)
    found = F.filter(F.map_entries(members), lambda entry: entry["key"] == leaf)
    last = F.get(found, F.size(found) - 1)
    integer = data_type in ("bigint", "long", "int", "integer")
    value = parse_id(last["value"]) if integer else last["value"].try_cast(data_type)
    return F.when(last.isNull(), F.lit(default)).otherwise(value).cast(data_type)


def winner_flag(winner_id: Column | str, team_id: Column | str) -> Column:
    """True only when the winner is set and equals the side's team; never NULL."""
    return F.coalesce(_col(winner_id) == _col(team_id), F.lit(False))


def zero_fill(count: Column | str) -> Column:
    """A count from an outer join, with NULL (nothing matched) read as 0."""
    return F.coalesce(_col(count), F.lit(0).cast(T.LongType()))


def null_placeholder(data_type: T.DataType | str) -> Column:
    """A typed NULL column (an untyped NULL would be stored as type void)."""
    return F.lit(None).cast(data_type)
