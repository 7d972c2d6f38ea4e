"""Clock conversions and timestamp text formats.

All renderings are explicit about their zone, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tickstar.functions.json import _col
from tickstar.schemas import EXCHANGE_ZONE

# Bar time on the exchange clock, without the offset.
# Event-time text accepted by landing validation: wall clock plus an optional
# numeric offset.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}:?\d{2})?$"


def parse_event_time(c: Column | str) -> Column:
    """Event-time text to a zone-less timestamp keeping the wall clock.

    ``'2026-03-02 09:30:00-05:00'`` gives 2026-03-02 09:30:00: the offset is
    dropped, not applied. NULL stays NULL; text that is not a wall clock
    ``yyyy-MM-dd HH:mm:ss`` with an optional numeric offset fails the job,
    whatever the session's ANSI setting.
    """
    c = _col(c)
    parsed = F.substring(c, 1, 19).try_cast("timestamp_ntz")
    message = F.concat(F.lit("malformed event_time: "), c)
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        ~c.rlike(EVENT_TIME_PATTERN) | parsed.isNull(),
        F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)


def is_event_time(c: Column | str) -> Column:
    """True for text that ``parse_event_time`` accepts: the pattern and a real date and time."""
    c = _col(c)
    return c.rlike(EVENT_TIME_PATTERN) & F.substring(c, 1, 19).try_cast("timestamp_ntz").isNotNull()


def read_time(c: Column | str) -> Column:
    """ISO-8601 text read as a zone-less time; NULL when missing or unreadable."""
    return _col(c).try_cast("timestamp_ntz")


def wall_clock(ts: Column | str, zone: str) -> Column:
    """An instant as the zone-less wall clock of ``zone``."""
    return F.convert_timezone(None, F.lit(zone), _col(ts))


def _clock_text(ntz: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a zone-less timestamp, whatever the session's zone.

    ``date_format`` would pass through the session's zone and move wall clocks that the
    zone skips; the plain string cast does not.
    """
    return F.substring(ntz.cast("timestamp_ntz").cast("string"), 1, 19)


def _fraction_digits(ntz: Column, digits: int) -> Column:
    """The first ``digits`` digits of the fraction of a second."""
    return F.rpad(F.substring(ntz.cast("timestamp_ntz").cast("string"), 21, digits), digits, "0")


def _offset_text(minutes: Column) -> Column:
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(minutes)
    return F.concat(sign, F.lpad((a / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((a % 60).cast("string"), 2, "0"))


def exchange_clock_text(ts: Column | str, zone: str = EXCHANGE_ZONE) -> Column:
    """An instant on the exchange clock with the offset in force.

    13:30 UTC on 2026-03-13 gives ``'2026-03-13 09:30:00-04:00'``.
    """
    local = wall_clock(ts, zone)
    utc = wall_clock(ts, "UTC")
    minutes = F.timestamp_diff("MINUTE", utc, local)
    return F.concat(_clock_text(local), _offset_text(minutes))


def _fraction(ntz: Column) -> Column:
    digits = _fraction_digits(ntz, 6)
    return F.when(digits != "000000", F.concat(F.lit("."), digits)).otherwise(F.lit(""))


def iso_utc_text(ts: Column | str, zone_suffix: str | None = "+00:00",
                 fraction: str = "auto") -> Column:
    """An instant as ISO-8601 UTC text, ``'2026-03-13T13:30:00+00:00'``.

    ``fraction='auto'`` writes ``.ffffff`` only when the instant has a
    fraction of a second, ``'always'`` always writes it and ``'never'`` drops
    it. ``zone_suffix=None`` leaves the text zone-less.
    """
    utc = wall_clock(ts, "UTC")
    base = F.replace(_clock_text(utc), F.lit(" "), F.lit("T"))
    if fraction == "always":
        frac = F.concat(F.lit("."), _fraction_digits(utc, 6))
    elif fraction == "never":
        frac = F.lit("")
    else:
        frac = _fraction(utc)
    parts = [base, frac] + ([F.lit(zone_suffix)] if zone_suffix else [])
    return F.concat(*parts)


def key_timestamp_text(ts: Column | str) -> Column:
    """A zone-less timestamp as key text, ``'yyyy-MM-dd HH:mm:ss.SSS'``."""
    return F.concat(_clock_text(_col(ts)), F.lit("."), _fraction_digits(_col(ts), 3))


def exchange_date(ts: Column | str, zone: str = EXCHANGE_ZONE) -> Column:
    """Calendar date of an instant on the exchange clock."""
    return F.to_date(wall_clock(ts, zone))
