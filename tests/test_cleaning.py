"""Typed ingestion writes: table, quarantine, and every line landing once."""

from __future__ import annotations

import pytest

from jamlens.plans import cleaning

from .conftest import rows


@pytest.mark.parametrize(
    "job,table,header",
    [
        (cleaning.ingest_jams, "jams", "jam_id"),
        (cleaning.ingest_likes, "likes", "user_id"),
        (cleaning.ingest_followers, "follows", "followed_user_id"),
    ],
)
def test_ingest_writes_table_and_quarantine(spark, data_root, tmp_path, job, table, header):
    folder = f"{data_root}/odd"
    out = str(tmp_path / "clean")
    written = job(spark, folder, out_dir=out)
    assert sorted(rows(written)) == sorted(rows(job(spark, folder)))
    quarantine = spark.read.parquet(f"{out}/{table}_quarantine")
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"field_count", "bad_id"}
    source = {"jams": "jam_lines", "likes": "like_lines", "follows": "follower_lines"}[table]
    lines = spark.read.parquet(f"{folder}/{source}.parquet").select("file", "line_no", "value").distinct()
    headers = lines.filter(lines.value.startswith(header + "\t") | (lines.value == header)).count()
    landed = written.select("file", "line_no").unionByName(quarantine.select("file", "line_no"))
    assert landed.count() == landed.distinct().count() == lines.count() - headers
    with pytest.raises(Exception):
        job(spark, folder, out_dir=out)
