"""The clean store: tables kept up to date from newly delivered files.

* ``refresh_store`` - jams, likes, timed likes, follows and quarantined lines,
  all published together
* ``jam_history``   - every version of each jam and the deliveries it lasted for
* ``upsert_jams``   - the current jams, merged delivery by delivery

Merges give the same table for any split of the files into runs and for any
order, and merging a delivery again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamlens.operators import ingest, merge
from jamlens.plans.cleaning import INGEST_JAMS_SQL
from jamlens.session import scratch_dir
from jamlens.sources.lines import FOLLOWER_LINES, JAM_LINES, LIKE_LINES, LIKE_LOG_LINES, load_jam_lines, read_line_table, table_path
from jamlens.sources.store import Store

_JAM_VALUES = "user_id string, artist string, title string, creation_date date, link string, track_uri string"
STORE_TABLES = {
    "jams": f"jam_id string, {_JAM_VALUES}, file string, line_no bigint",
    "likes": "user_id string, jam_id string, n_lines bigint, first_file string, first_line_no bigint",
    "timed_likes": "user_id string, jam_id string, liked_at timestamp, n_lines bigint",
    "follows": "followed_user_id string, follower_user_id string",
    "quarantine": "table_name string, file string, line_no bigint, value string, reason string",
}
_FILES = "table_name string, file string"

# Per input: its reader, the table it feeds, how its valid rows become that
# table's rows, and how those merge with the table's present ones.
_FEEDS = {
    JAM_LINES: (ingest.ingest_jam_lines, "jams", lambda rows: rows.select(*merge.CURRENT_JAM_COLUMNS), merge.current_jams),
    LIKE_LINES: (ingest.ingest_like_lines, "likes", merge.distinct_likes, merge.combine_distinct_likes),
    LIKE_LOG_LINES: (ingest.ingest_like_log_lines, "timed_likes", merge.timed_likes, merge.combine_timed_likes),
    FOLLOWER_LINES: (ingest.ingest_follower_lines, "follows", merge.distinct_follows, lambda rows: rows.distinct()),
}


def refresh(spark: SparkSession, lines: dict[str, DataFrame], store_dir: str) -> bool:
    """Merge all files of ``lines`` that the store hasn't handled; False if there are none.

    ``lines`` maps input names to line tables. The files handled are published
    with the tables, so a run that stops before the end counts for nothing.
    """
    run = Store(spark, store_dir).begin()
    handled = run.read("files", _FILES)
    files = None
    for name, table in lines.items():
        own = table.select(F.lit(name).alias("table_name"), "file").distinct()
        files = own if files is None else files.unionByName(own)
    run.append("files", files.join(handled, ["table_name", "file"], "left_anti"))
    new_files = spark.read.schema(_FILES).parquet(f"{run.store.root}/{run.tables['files'][-1]}")
    if new_files.isEmpty():
        return False

    quarantine = None
    for name, (ingested, table, shaped, merged) in _FEEDS.items():
        if name not in lines:
            continue
        result = ingested(lines[name].join(new_files.filter(F.col("table_name") == name).select("file"), "file", "left_semi"))
        present = run.read(table, STORE_TABLES[table])
        columns = present.columns
        run.replace(table, merged(present.unionByName(shaped(result.valid).select(*columns))).select(*columns))
        bad = result.quarantine.select(F.lit(name).alias("table_name"), "file", "line_no", "value", "reason")
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    run.append("quarantine", quarantine)
    run.commit()
    return True


def store_sizes(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(table_name, n_rows)`` of every store table, all as one finished run left them."""
    run, sizes = Store(spark, store_dir).begin(), None
    for name, schema in STORE_TABLES.items():
        own = run.read(name, schema).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        sizes = own if sizes is None else sizes.unionByName(own)
    return sizes


def refresh_store(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring the clean store up to date with the delivered files and count its tables.

    Without ``store_dir`` a new store is built under the shared checkpoint folder.
    """
    store_dir = store_dir or scratch_dir(spark, "store")
    refresh(spark, {name: read_line_table(spark, table_path(base_dir, name)) for name in _FEEDS}, store_dir)
    return store_sizes(spark, store_dir)


# ------------------------------------------------------------ kept jam tables


def merge_jam_delivery(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Merge a delivery of jam lines into the ``jams`` table kept in ``store_dir``."""
    run = Store(spark, store_dir).begin()
    run.replace("jams", merge.merge_jams(run.read("jams", STORE_TABLES["jams"]), ingest.ingest_jam_lines(lines).valid))
    run.commit()
    return run.read("jams", STORE_TABLES["jams"])


def upsert_jams(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Current jams: one row per jam id holding its last valid delivery."""
    return merge_jam_delivery(spark, load_jam_lines(spark, base_dir), store_dir or scratch_dir(spark, "jams"))


_SPAN = "from_file string, from_line_no bigint, to_file string, to_line_no bigint"
HISTORY = f"jam_id string, version int, {_JAM_VALUES}, {_SPAN}"
# Kept beside each version: its later rows, which an older delivery may yet part from it.
_KEPT_HISTORY = f"{HISTORY}, repeats array<struct<file:string,line_no:bigint>>"


def jam_versions(rows: DataFrame) -> DataFrame:
    """Versions of each jam from its typed rows; neighbours with equal values are one version."""
    jam = Window.partitionBy("jam_id").orderBy("file", "line_no")
    values = F.struct(*merge.JAM_VALUE_COLUMNS)
    place = F.struct("file", "line_no")
    numbered = (
        rows.select("jam_id", "file", "line_no", values.alias("values")).distinct()
        .withColumn("new", ~F.col("values").eqNullSafe(F.lag("values").over(jam)))
        .withColumn("version", F.sum(F.col("new").cast("int")).over(jam).cast("int"))
    )
    versions = numbered.groupBy("jam_id", "version").agg(F.first("values").alias("values"), F.sort_array(F.collect_list(place)).alias("places"))
    start = F.get("places", F.lit(0))
    after = F.lead(start).over(Window.partitionBy("jam_id").orderBy("version"))
    return versions.withColumn("next", after).select(
        "jam_id", "version", "values.*", start["file"].alias("from_file"), start["line_no"].alias("from_line_no"),
        F.col("next.file").alias("to_file"), F.col("next.line_no").alias("to_line_no"), F.slice("places", F.lit(2), F.size("places")).alias("repeats"),
    )


def merge_jam_history(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Merge a delivery into the ``jam_history`` table kept in ``store_dir``.

    Jams that the delivery doesn't name keep their versions as they are. The
    others are put together again from their rows, so a delivery that comes late
    splits, joins or renumbers versions as if it had come in time.
    """
    run = Store(spark, store_dir).begin()
    history = run.read("jam_history", _KEPT_HISTORY)
    new = ingest.ingest_jam_lines(lines).valid.select("jam_id", *merge.JAM_VALUE_COLUMNS, "file", "line_no")
    named = new.select("jam_id").distinct()
    places = F.concat(F.array(F.struct(F.col("from_file").alias("file"), F.col("from_line_no").alias("line_no"))), "repeats")
    known = history.join(named, "jam_id", "left_semi").select("jam_id", *merge.JAM_VALUE_COLUMNS, F.explode(places).alias("place"))
    changed = jam_versions(new.unionByName(known.select("jam_id", *merge.JAM_VALUE_COLUMNS, "place.*")))
    run.replace("jam_history", history.join(named, "jam_id", "left_anti").unionByName(changed))
    run.commit()
    return run.read("jam_history", _KEPT_HISTORY).drop("repeats")


def jam_history(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every version of each jam, with the delivered lines where it began and ended."""
    return merge_jam_history(spark, load_jam_lines(spark, base_dir), store_dir or scratch_dir(spark, "jam-history"))


# ------------------------------------------------ specification in DuckDB SQL

JAM_HISTORY_SQL = f"""
WITH r AS (SELECT *, (user_id, artist, title, creation_date, link, track_uri) AS v FROM ({INGEST_JAMS_SQL})),
n AS (SELECT *, row_number() OVER w AS place, v IS DISTINCT FROM lag(v) OVER w AS changed FROM r WINDOW w AS (PARTITION BY jam_id ORDER BY file, line_no))
SELECT jam_id, CAST(row_number() OVER w AS INTEGER) AS version, user_id, artist, title, creation_date, link, track_uri,
       file AS from_file, line_no AS from_line_no, lead(file) OVER w AS to_file, lead(line_no) OVER w AS to_line_no
FROM n WHERE place = 1 OR changed WINDOW w AS (PARTITION BY jam_id ORDER BY file, line_no)
"""
