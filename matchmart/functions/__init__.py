"""Column functions shared by the flatteners and the models."""

from matchmart.functions.scalars import (
    ISO_UTC_PATTERN,
    array_slot,
    is_bad_id,
    is_bad_timestamp,
    json_path_or_default,
    nested_field,
    null_placeholder,
    parse_id,
    parse_iso_timestamp,
    stamp_ingested_at,
    timestamp_ntz_literal,
    winner_flag,
    zero_fill,
)

__all__ = [
    "ISO_UTC_PATTERN",
    "array_slot",
    "is_bad_id",
    "is_bad_timestamp",
    "json_path_or_default",
    "nested_field",
    "null_placeholder",
    "parse_id",
    "parse_iso_timestamp",
    "stamp_ingested_at",
    "timestamp_ntz_literal",
    "winner_flag",
    "zero_fill",
]
