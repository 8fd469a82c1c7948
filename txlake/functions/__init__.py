"""Column-expression builders shared by the operators (all JVM-side)."""

from txlake.functions.money import round_half_away
from txlake.functions.text import utf8_text
from txlake.functions.timecols import floor_div, minute_start, trigger_batch_id, trigger_clock, utc_date
from txlake.functions.timeparse import parse_event_time

__all__ = [
    "floor_div",
    "minute_start",
    "parse_event_time",
    "round_half_away",
    "trigger_batch_id",
    "trigger_clock",
    "utc_date",
    "utf8_text",
]
