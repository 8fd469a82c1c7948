"""ISO-8601 event-time parsing for the lake.

Readable text: optional surrounding white space; a four-digit year, optionally
``-month`` and then ``-day`` (one or two digits each); optionally ``T`` or one
space, then an hour, optionally ``:minute`` and ``:second`` with a fraction
(kept to the microsecond, further digits dropped); optionally ``Z`` or an
offset ``+hh:mm``, ``-hh:mm`` or ``+hhmm``, which is honoured. No offset means
UTC and missing parts default to the start, so ``2024`` is 2024-01-01T00:00Z.
Anything else - compact forms, epoch numbers, words, impossible dates or times,
empty text - gives null. The grammar is matched explicitly instead of through
``to_timestamp`` because Spark's own parser also takes time-only text (as
today), zone names and session-zone-relative text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Group 1: the date and time; group 2: ``Z`` or the offset.
EVENT_TIME_PATTERN = (
    r"^(\d{4}(?:-\d{1,2}(?:-\d{1,2})?)?"
    r"(?:[T ]\d{1,2}(?::\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?)?)"
    r"(Z|[+-]\d{2}:?\d{2})?$"
)

# Rewrites that complete the date and time into the full form yyyy-M-dTH:m:s[.f].
_COMPLETIONS = [
    (r"^(\d{4})(?=[T ]|$)", "$1-01-01"),
    (r"^(\d{4}-\d{1,2})(?=[T ]|$)", "$1-01"),
    (r"^(\d{4}-\d{1,2}-\d{1,2})$", "$1T00:00:00"),
    (r"^(\S+[T ]\d{1,2})$", "$1:00:00"),
    (r"^(\S+[T ]\d{1,2}:\d{1,2})$", "$1:00"),
]


def parse_event_time(col: Column | str) -> Column:
    """Parse ISO-8601 text into a TimestampType instant; null when unreadable.

    The grammar's regular expression splits the text into its date-time and
    its zone. The date-time is completed to a full form and read as UTC by
    Spark's native parser, which rejects impossible dates and times; the
    offset (up to 23:59 either way) is then taken off in microseconds. The
    result does not depend on the session time zone.
    """
    text = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    body = F.regexp_extract(trimmed, EVENT_TIME_PATTERN, 1)
    zone = F.regexp_extract(trimmed, EVENT_TIME_PATTERN, 2)
    full = body
    for pattern, replacement in _COMPLETIONS:
        full = F.regexp_replace(full, pattern, replacement)
    local = F.try_to_timestamp(F.concat(full, F.lit("Z")))
    has_offset = ~zone.isin("", "Z")
    hours = F.when(has_offset, F.substring(zone, 2, 2).cast("int")).otherwise(F.lit(0))
    minutes = F.when(has_offset, F.substring(zone, -2, 2).cast("int")).otherwise(F.lit(0))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    shift = sign * (hours * 3600 + minutes * 60).cast("long") * F.lit(1_000_000)
    in_range = (hours <= 23) & (minutes <= 59)
    return F.when((body != "") & in_range, F.timestamp_micros(F.unix_micros(local) - shift))
