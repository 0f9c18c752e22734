"""Report periods, date parsing for log file names, and ``TIMESTAMP_NTZ`` arithmetic."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG_FILE_NAME_PATTERN = (
    r"^pageviews-(?!0000)[0-9]{8}-(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9](?:\.gz)?\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class Period:
    """A range of ``days`` consecutive dates beginning at ``start``."""

    start: date
    days: int

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a period needs at least one day, not {self.days}")

    @property
    def end(self) -> date:
        """The last date of the period (inclusive)."""
        return self.start + timedelta(days=self.days - 1)

    def shifted(self, days: int) -> "Period":
        """Return a period of the same length, shifted forward by ``days``."""
        return Period(self.start + timedelta(days=days), self.days)

    def contains(self, day: Column) -> Column:
        """Return whether a date falls within the period."""
        return day.between(self.start, self.end)

    def index_of(self, day: Column) -> Column:
        """Return the offset in days from the start of the period."""
        return F.datediff(day, F.lit(self.start))

    def date_at(self, index: Column) -> Column:
        """Return the date ``index`` days after the start of the period."""
        return F.date_add(F.lit(self.start), index.cast("int"))

    def may_hold_file(self, file_name: Column) -> Column:
        """Return a file name range predicate that lets scans prune files and row groups."""
        return file_name.between(
            _log_file_prefix(self.start), _log_file_prefix(self.end) + "-235959.gz"
        )


REPORT_PERIOD = Period(date(2018, 3, 8), 30)


def is_in_dates(day: Column, dates: Iterable[date]) -> Column:
    """Return whether a date is in ``dates``. Supports any date a log file name can encode."""
    # PySpark cannot pass a date before the year 1000 as a literal.
    return F.unix_date(day).isin([(d - date(1970, 1, 1)).days for d in dates])


def _log_file_prefix(day: date) -> str:
    return "pageviews-" + day.isoformat().replace("-", "")


def log_date(file_name: Column) -> Column:
    """Parse the date from a ``pageviews-yyyyMMdd-HHmmss[.gz]`` name; null for any other name."""
    date_parts = [
        F.substring(file_name, pos, width) for pos, width in ((11, 4), (15, 2), (17, 2))
    ]
    return F.when(
        file_name.rlike(_LOG_FILE_NAME_PATTERN),
        F.concat_ws("-", *date_parts).try_cast("date"),
    )


def log_hour(file_name: Column) -> Column:
    """Parse the hour (0 to 23) from a file name that ``log_date`` accepts."""
    return F.substring(file_name, 20, 2).try_cast("int")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch microseconds, regardless of session time zone."""
    # timestampdiff would convert through the session time zone and shift times in a DST gap.
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), interval_literal(_MICROSECOND)
    )


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit used by ``epoch_micros``."""
    return duration // _MICROSECOND


def interval_literal(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL {timedelta_to_micros(duration)} MICROSECONDS")
