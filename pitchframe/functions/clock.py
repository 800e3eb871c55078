"""Match clock, date and timestamp expressions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.numeric import clip

# Wall-clock duration, in seconds, that represents a 90-minute match.
DEFAULT_MATCH_SECONDS = 120.0
MIN_MATCH_SECONDS = 15.0

MATCH_MINUTES = 90
PHASE_MINUTES = 15

# A longer interval between consecutive frames counts as a gap in the recording.
MAX_FRAME_MILLIS = 2000

# Rows received more than this long after their event time count as late.
ALLOWED_DELAY = timedelta(minutes=10)

_SECONDS_PER_DAY = 86_400


def effective_match_seconds(match_seconds: Column) -> Column:
    """Return the match duration in seconds, applying the default and the minimum."""
    duration = F.coalesce(match_seconds, F.lit(DEFAULT_MATCH_SECONDS))
    return F.greatest(duration, F.lit(MIN_MATCH_SECONDS))


def match_minute(elapsed_s: Column, match_seconds: Column) -> Column:
    """Return the 1-based match minute, capped at 90 even if play continues."""
    elapsed_minutes = elapsed_s / effective_match_seconds(match_seconds) * MATCH_MINUTES
    return (F.floor(clip(elapsed_minutes, 0, MATCH_MINUTES - 1)) + 1).cast("int")


def match_phase(minute: Column) -> Column:
    """Return the 0-based index of the 15-minute phase containing ``minute``."""
    return F.floor((minute - 1.0) / PHASE_MINUTES).cast("int")


def seconds_to_millis(seconds: Column) -> Column:
    """Convert ``seconds`` to integer milliseconds, so that sums and comparisons are exact."""
    return F.rint(seconds * 1000.0).cast("bigint")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def is_on_time() -> Column:
    """Return whether a feed row's ``received_at`` is within the allowed delay of its ``ts``."""
    return F.col("received_at") <= F.col("ts") + F.lit(ALLOWED_DELAY)
