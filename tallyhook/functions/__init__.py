"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from tallyhook.functions.names import category_key, name_key, pick_first
from tallyhook.functions.numbers import loose_uint, pct_half_up, reads_as_zero
from tallyhook.functions.dates import day_end, day_start, month_before
from tallyhook.functions.text import url_decode_lenient

__all__ = [
    "category_key", "name_key", "pick_first", "loose_uint", "pct_half_up", "reads_as_zero",
    "day_end", "day_start", "month_before", "url_decode_lenient",
]
