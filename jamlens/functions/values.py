"""Column expressions that validate and type individual field values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamlens.functions.text import _col

# A site id: 32 lower-case hexadecimal characters.
HEX_ID_PATTERN = r"^[0-9a-f]{32}\z"
# A calendar date, optionally followed by a time of day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Host of an http(s) link: the text after the scheme up to / : ? # or the end.
LINK_HOST_PATTERN = r"(?i)^https?://([^/:?#]*)"


def clean_id(c: str | Column) -> Column:
    """Trim blanks and lower-case an id field."""
    return F.lower(F.trim(_col(c)))


def is_site_id(c: str | Column) -> Column:
    """True when the trimmed, lower-cased value is a 32-character hex id.

    NULL input gives false, so the result can be used directly in filters.
    """
    return F.coalesce(clean_id(c).rlike(HEX_ID_PATTERN), F.lit(False))


def parse_creation_date(c: str | Column) -> Column:
    """DATE of a ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` field, else NULL.

    The first ten characters must be a real calendar day, so ``0000-00-00``
    and ``2013-02-30`` give NULL, as do ``12/05/2013`` and empty fields.
    """
    text = _col(c)
    day = F.try_to_date(F.substr(text, F.lit(1), F.lit(10)), "yyyy-MM-dd")
    return F.when(text.rlike(DATE_TEXT_PATTERN), day)


def parse_utc_time(c: str | Column) -> Column:
    """TIMESTAMP of a real ``YYYY-MM-DD HH:MM:SS`` in UTC, else NULL.

    Built from the day and the seconds since midnight, so the session's time
    zone and its clock changes play no part.
    """
    text = _col(c)
    part = lambda begin: F.substring(text, begin, 2).try_cast("int")
    seconds = part(12) * 3600 + part(15) * 60 + part(18)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    return F.when(text.rlike(TIME_TEXT_PATTERN), F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + seconds))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def link_host(c: str | Column) -> Column:
    """Lower-cased host of an ``http://`` or ``https://`` link; ``''`` otherwise."""
    return F.lower(F.regexp_extract(_col(c), LINK_HOST_PATTERN, 1))


def empty_to_null(c: str | Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.nullif(_col(c), F.lit(""))
