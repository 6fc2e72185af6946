"""Date and duration expressions over UTC TIMESTAMP_NTZ values, all independent of the session time zone."""

BUSINESS_ZONE = "Europe/Moscow"
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The origin precedes any real timestamp, so offsets are positive and truncation is equivalent to flooring.
ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNIX_EPOCH_SECOND = 62_135_596_800

# A delivery with a departure time but no arrival time is assumed to last twelve hours.
BUSY_UNTIL = "coalesce(actual_delivery_at, actual_departure_at + INTERVAL 12 HOURS)"


def to_second_index(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since `ORIGIN`."""
    return f"CAST({timestamp} - {ORIGIN} AS BIGINT)"


def business_day(timestamp: str) -> str:
    """Return the date in the business time zone, avoiding the per-row zone lookup of `convert_timezone`."""
    local_time = f"from_utc_timestamp(timestamp_seconds({to_second_index(timestamp)} - {_UNIX_EPOCH_SECOND}), '{BUSINESS_ZONE}')"
    return f"date_from_unix_date(CAST(floor(unix_seconds({local_time}) / {SECONDS_PER_DAY}) AS INT))"


def business_month(timestamp: str) -> str:
    """Return the first day of the month in the business time zone."""
    return f"trunc({business_day(timestamp)}, 'MONTH')"


def start_of_business_day(day: str) -> str:
    """Return the UTC timestamp at which a business day begins."""
    return f"convert_timezone('{BUSINESS_ZONE}', 'UTC', CAST({day} AS TIMESTAMP_NTZ))"


def minutes_between(start: str, end: str) -> str:
    """Count minute boundaries crossed, not elapsed minutes: 00:00:59 to 00:01:00 is 1."""
    return f"({to_second_index(end)} DIV 60 - {to_second_index(start)} DIV 60)"


def micros_between(start: str, end: str) -> str:
    return f"CAST(CAST({end} - {start} AS DECIMAL(18,6)) * 1000000 AS BIGINT)"
