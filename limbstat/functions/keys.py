"""Keys, links and buckets derived from row values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from limbstat.functions.numeric import as_column

# Where report documents live: the link base and bucket served to users.
DEFAULT_REPORT_BASE_URL = "http://localhost:8082"
DEFAULT_REPORT_BUCKET = "user-reports"


def report_version(day: Column | str) -> Column:
    """The cache version of a report: its day as YYYY-MM-DD."""
    return F.date_format(as_column(day), "yyyy-MM-dd")


def safe_email(email: Column | str) -> Column:
    """The email as used inside a storage key: every '/' replaced by '_'."""
    return F.replace(as_column(email), F.lit("/"), F.lit("_"))


def report_key(email: Column | str, version: Column | str) -> Column:
    """'reports/<email with / as _>/report-<version>.json'."""
    return F.concat(F.lit("reports/"), safe_email(email), F.lit("/report-"),
                    as_column(version), F.lit(".json"))


def report_url(key: Column | str, base: str = DEFAULT_REPORT_BASE_URL,
               bucket: str = DEFAULT_REPORT_BUCKET) -> Column:
    """'<base>/<bucket>/<key>', with no escaping."""
    return F.concat(F.lit(f"{base.rstrip('/')}/{bucket}/"), as_column(key))


def version_of_key(key: Column | str) -> Column:
    """The YYYY-MM-DD between '/report-' and '.json' at the end of a key."""
    return F.regexp_extract(as_column(key), r"/report-([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$", 1)


# Epoch milliseconds of the years 1 to 9999.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def known_millis(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds; 0 when missing or outside the years 1 to 9999."""
    ms = as_column(epoch_ms).cast("long")
    return F.when(ms.between(FIRST_MILLIS, LAST_MILLIS), ms).otherwise(0)


def change_time(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds as an instant; a missing value or one that no calendar
    date has gives 1970-01-01."""
    return F.timestamp_millis(known_millis(epoch_ms))


def month_bucket_of_millis(epoch_ms: Column | str) -> Column:
    """year * 100 + month of an epoch-millisecond instant, in UTC whatever the
    session time zone; a missing value or one that no calendar date has gives 197001."""
    ms = known_millis(epoch_ms)
    whole_days = (ms - F.pmod(ms, F.lit(86_400_000))) / F.lit(86_400_000)
    day = F.date_from_unix_date(whole_days.cast("int"))
    return F.year(day) * 100 + F.month(day)


def delete_flag(deleted: Column | str, op: Column | str) -> Column:
    """1 when the delete marker is 'true' or the operation is 'd', else 0; never NULL."""
    flagged = as_column(deleted).eqNullSafe(F.lit("true")) | as_column(op).eqNullSafe(F.lit("d"))
    return flagged.cast("int")
