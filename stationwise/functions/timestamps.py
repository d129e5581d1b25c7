"""ISO-8601 parsing and formatting, independent of the session time zone.

The weather service sends times such as ``2026-04-28T11:53:01-06:00`` and
stored cursors hold ``2026-04-28T17:53:01+00:00``.  Tables keep the instant
as a UTC wall clock in ``timestamp_ntz``.  A plain cast to ``timestamp_ntz``
silently drops the offset, so the text is split into its local part and
its offset and the offset is subtracted explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted form: date, 'T' or one space, HH:MM:SS, an optional fraction of
# one to six digits, then an optional offset (+HH:MM, -HH:MM or Z).
ISO_INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\z"
)

# Texts that mean "no cursor stored yet".
NO_CURSOR_TEXTS = ("", "null")


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_iso_instant(text: Column | str, offset_required: bool = True) -> Column:
    """Parse ISO-8601 text into the instant as a UTC wall clock.

    Returns ``timestamp_ntz``; NULL for NULL, empty, malformed or
    out-of-range text, and, when ``offset_required``, for text without an
    offset.  Without an offset (allowed only when not required) the text is
    taken as UTC.
    """
    s = _col(text)
    # Text that matches ends in its offset, so one match is enough and the rest is cut by place.
    offset = (F.when(s.endswith("Z"), F.lit("Z"))
              .when(F.substring(s, -6, 1).isin("+", "-"), F.substring(s, -6, 6))
              .otherwise(F.lit("")))
    local = s.substr(F.lit(1), F.length(s) - F.length(offset)).try_cast("timestamp_ntz")
    off_hours = F.substring(offset, 2, 2).try_cast("int")
    off_minutes = F.substring(offset, 5, 2).try_cast("int")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_total = F.when(offset.isin("", "Z"), F.lit(0)).otherwise(
        sign * (off_hours * 60 + off_minutes))
    offset_ok = offset.isin("", "Z") | ((off_hours <= 18) & (off_minutes <= 59))
    matched = s.rlike(ISO_INSTANT_PATTERN)
    if offset_required:
        matched = matched & (offset != "")
    return F.when(matched & offset_ok,
                  F.timestamp_add("MINUTE", -offset_total, local))


def format_iso_utc(ts: Column | str) -> Column:
    """Format a UTC wall clock as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``.

    The fraction appears only when it is non-zero, always with six digits.
    Built from the canonical text of ``timestamp_ntz``, so the result does
    not depend on the session time zone.
    """
    t = _col(ts).cast("timestamp_ntz")
    text = t.cast("string")
    base = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
    frac = F.substring(text, 21, 6)
    frac_part = F.when(F.length(frac) > 0,
                       F.concat(F.lit("."), F.rpad(frac, 6, "0"))).otherwise(F.lit(""))
    return F.when(t.isNotNull(), F.concat(base, frac_part, F.lit("+00:00")))


def is_no_cursor(text: Column | str) -> Column:
    """True when a stored cursor text means "nothing loaded yet"."""
    s = _col(text)
    return s.isNull() | s.isin(*NO_CURSOR_TEXTS)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a UTC wall clock (``timestamp_ntz``).

    Built from the value's own date and time fields.  ``timestamp_diff`` and
    ``date_trunc`` pass wall clocks through the session time zone, which
    moves times that fall in a daylight-saving gap of that zone; this does
    not.
    """
    t = _col(ts)
    seconds = (F.unix_date(F.to_date(t)).cast("long") * 86_400
               + F.hour(t) * 3_600 + F.minute(t) * 60)
    fraction = (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return seconds * 1_000_000 + fraction


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds, independent of the session time zone."""
    return epoch_micros(end) - epoch_micros(start)
