"""Column expressions: time conversion, calendar parts, play keys, casts and text rules."""

from encore.functions.casting import cast_check, has_text, round_whole, strict_cast
from encore.functions.text import nfc, normalize_name, strip_lower, strip_ws
from encore.functions.time import (calendar_parts, lake_calendar, lake_start_time,
                                   warehouse_calendar, warehouse_start_time)

__all__ = [
    "cast_check", "has_text", "round_whole", "strict_cast",
    "nfc", "normalize_name", "strip_lower", "strip_ws", "calendar_parts", "lake_calendar",
    "lake_start_time", "warehouse_calendar", "warehouse_start_time",
]
