"""Timestamp and date expressions. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

# Event time is the producer's timestamp, falling back to the arrival time if it is missing.
EVENT_TIME = "coalesce(observed_at, received_at)"

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"
)
_EPOCH_MILLIS_PATTERN = r"^[+-]?\d{1,14}\z"


def timestamp_literal(timestamp: datetime) -> str:
    """Convert a timezone-aware `datetime` to a SQL constant."""
    return f"timestamp_micros({(timestamp - EPOCH) // timedelta(microseconds=1)})"


def _period_start_micros(timestamp: str, period_micros: int) -> str:
    return (
        f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros}))"
    )


def period_start(timestamp: str, period_micros: int) -> str:
    """Truncate a timestamp to a multiple of `period_micros` microseconds since the Unix epoch."""
    return f"timestamp_micros({_period_start_micros(timestamp, period_micros)})"


def epoch_hour(timestamp: str) -> str:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return f"({_period_start_micros(timestamp, HOUR)} DIV {HOUR})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({_period_start_micros(timestamp, DAY)} DIV {DAY}))"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / {SECOND})"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp with a zone offset. Return null for any other input."""
    return f"IF({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP), NULL)"


def parse_epoch_millis(text: str) -> str:
    """Parse epoch milliseconds into a timestamp. Return null for any other input."""
    return f"IF({text} RLIKE r'{_EPOCH_MILLIS_PATTERN}', timestamp_millis(try_cast({text} AS BIGINT)), NULL)"
