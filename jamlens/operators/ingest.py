"""Typed ingestion of the raw line tables, with a quarantine for bad lines.

Each raw line is classified exactly once:

* ``header``      - the file's header line (first field is the first column name);
* ``valid``       - the expected number of fields and well-formed ids;
* ``quarantined`` - anything else, with a ``reason`` of ``field_count`` or
  ``bad_id``. Blank lines have one (empty) field, so they fail the count.

A line delivered twice (same ``file`` and ``line_no``) is ingested once.
Classification is a pure per-row projection, so it runs inside the scan's
stage; only the copy removal shuffles, keyed on the line address.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamlens.functions.text import field, split_fields
from jamlens.functions.values import clean_id, empty_to_null, is_site_id, parse_creation_date, parse_utc_time
from jamlens.sources.lines import distinct_lines

HEADER = "header"
VALID = "valid"
QUARANTINED = "quarantined"
BAD_FIELD_COUNT = "field_count"
BAD_ID = "bad_id"


@dataclass(frozen=True)
class LineRule:
    """Shape of a valid line of one input table."""

    header_first_field: str
    id_fields: tuple[int, ...]
    field_counts: tuple[int, ...]
    empty_extra_allowed: bool


# jams: 7 fields, or 8 when a trailing tab leaves the 8th empty.
JAM_RULE = LineRule("jam_id", (1, 2), (7,), True)
# likes: 2 fields, or 3 with an ignored third field (a date).
LIKE_RULE = LineRule("user_id", (1, 2), (2, 3), False)
# followers: 2 fields, or 3 when a trailing tab leaves the 3rd empty.
FOLLOWER_RULE = LineRule("followed_user_id", (1, 2), (2,), True)


def _count_ok(fields: Column, rule: LineRule) -> Column:
    n = F.size(fields)
    ok = n.isin(*rule.field_counts)
    if rule.empty_extra_allowed:
        last = max(rule.field_counts) + 1
        ok = ok | ((n == last) & (field(fields, last) == ""))
    return ok


def classify_lines(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Add ``fields``, ``kind`` and ``reason`` to each line of a line table."""
    fields = split_fields("value")
    ids_ok = F.lit(True)
    for i in rule.id_fields:
        ids_ok = ids_ok & is_site_id(field("fields", i))
    with_fields = lines.withColumn("fields", fields)
    reason = (
        F.when(field("fields", 1) == rule.header_first_field, F.lit(None))
        .when(~_count_ok(F.col("fields"), rule), F.lit(BAD_FIELD_COUNT))
        .when(~ids_ok, F.lit(BAD_ID))
    )
    kind = (
        F.when(field("fields", 1) == rule.header_first_field, F.lit(HEADER))
        .when(reason.isNull(), F.lit(VALID))
        .otherwise(F.lit(QUARANTINED))
    )
    return with_fields.withColumn("reason", reason).withColumn("kind", kind)


@dataclass(frozen=True)
class Ingested:
    """Result of ingesting one line table."""

    valid: DataFrame
    quarantine: DataFrame


def _split(classified: DataFrame, typed: list[Column]) -> Ingested:
    valid = classified.filter(F.col("kind") == VALID).select("file", "line_no", *typed)
    quarantine = classified.filter(F.col("kind") == QUARANTINED).select(
        "file", "line_no", "value", "reason"
    )
    return Ingested(valid, quarantine)


def jam_columns() -> list[Column]:
    f = F.col("fields")
    return [
        clean_id(field(f, 1)).alias("jam_id"),
        clean_id(field(f, 2)).alias("user_id"),
        field(f, 3).alias("artist"),
        field(f, 4).alias("title"),
        parse_creation_date(field(f, 5)).alias("creation_date"),
        empty_to_null(field(f, 6)).alias("link"),
        empty_to_null(field(f, 7)).alias("track_uri"),
    ]


def like_columns() -> list[Column]:
    f = F.col("fields")
    return [clean_id(field(f, 1)).alias("user_id"), clean_id(field(f, 2)).alias("jam_id")]


def follower_columns() -> list[Column]:
    f = F.col("fields")
    return [
        clean_id(field(f, 1)).alias("followed_user_id"),
        clean_id(field(f, 2)).alias("follower_user_id"),
    ]


def ingest_jam_lines(lines: DataFrame, deduplicate: bool = True) -> Ingested:
    """Typed jams ``(file, line_no, jam_id, user_id, artist, title,
    creation_date, link, track_uri)`` and quarantined jam lines."""
    src = distinct_lines(lines) if deduplicate else lines
    return _split(classify_lines(src, JAM_RULE), jam_columns())


def ingest_like_lines(lines: DataFrame, deduplicate: bool = True) -> Ingested:
    """Typed likes ``(file, line_no, user_id, jam_id)`` and quarantined like lines."""
    src = distinct_lines(lines) if deduplicate else lines
    return _split(classify_lines(src, LIKE_RULE), like_columns())


def ingest_like_log_lines(lines: DataFrame, deduplicate: bool = True) -> Ingested:
    """Typed timed likes ``(file, line_no, user_id, jam_id, liked_at)``.

    A line without a real time counts, with a null ``liked_at``.
    """
    src = distinct_lines(lines) if deduplicate else lines
    liked_at = parse_utc_time(field("fields", 3)).alias("liked_at")
    return _split(classify_lines(src, LIKE_RULE), [*like_columns(), liked_at])


def ingest_follower_lines(lines: DataFrame, deduplicate: bool = True) -> Ingested:
    """Typed follow edges ``(file, line_no, followed_user_id, follower_user_id)``."""
    src = distinct_lines(lines) if deduplicate else lines
    return _split(classify_lines(src, FOLLOWER_RULE), follower_columns())
