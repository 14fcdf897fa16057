"""Column expressions built only from Spark's built-in functions."""

from docnorm.functions.keys import random_uuid, stable_uuid
from docnorm.functions.text import fold_text, plate_key, tag_key
from docnorm.functions.times import (
    floor_to_seconds,
    epoch_seconds_to_timestamp,
    parse_fixed_timestamp,
    parse_instant,
    utc_date,
)

__all__ = [
    "epoch_seconds_to_timestamp",
    "floor_to_seconds",
    "fold_text",
    "parse_fixed_timestamp",
    "parse_instant",
    "plate_key",
    "random_uuid",
    "stable_uuid",
    "tag_key",
    "utc_date",
]
