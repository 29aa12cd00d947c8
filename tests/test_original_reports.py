"""The four original reports on a hand-worked fixture with odd rows."""

from __future__ import annotations

import itertools

import pytest

from jamlens.operators.rank import check_n
from jamlens.sources.lines import read_text_lines

from .conftest import line_table, rows, write_line_tables

JAMS = [
    "jam_id\tuser_id\tartist\ttitle",
    "j1\tu1\tAlt-J\tBreezeblocks\t2012-01-01",
    "j2\tU1\talt j\tbreezeblocks",
    "j3\tu2\tALT-J\tBreezeblocks",
    "j4\tu2\tLorde\tRoyals",
    "j5\tu3\tLorde\tRoyals",
    "j6\tu3\tLorde\tRoyals?",
    "j7\tu4\tGrimes\t",
    "j8\tu5\tGrimes",
    "j-9\tu4\tBlur\tTender",
    "",
    "j10\tu6",
]
LIKES = ["user_id\tjam_id", "u2\tj1", "u2\tJ1", "u1\tj4", "u3\tj5", "u1\tj8", "u1\tj-9", "u1\tj99", "u7", "u8\t"]
FOLLOWERS = ["u1\tu2", "u2\tu1"]


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_line_tables(spark, str(tmp_path_factory.mktemp("ref")), JAMS, LIKES, FOLLOWERS)


def test_bad_n_is_rejected():
    for bad in (-1, 1.5, "5", True):
        with pytest.raises(ValueError):
            check_n(bad)


def test_read_text_lines_numbers_lines_across_splits(spark, tmp_path):
    # Made-up deliveries with blank lines, CRLF and no final line break.
    lines_a = [f"row {i}\twith\ttabs" if i % 7 else "" for i in range(1, 4001)]
    lines_b = ["x\ty", "", "last"]
    (tmp_path / "a.tsv").write_text("\n".join(lines_a) + "\n")
    (tmp_path / "b.tsv").write_bytes("\r\n".join(lines_b).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = rows(read_text_lines(spark, str(tmp_path)).orderBy("file", "line_no"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("a.tsv", i + 1, v) for i, v in enumerate(lines_a)] + [("b.tsv", i + 1, v) for i, v in enumerate(lines_b)]
    assert got == expected


def test_line_table_helper(spark):
    assert line_table(spark, ["a", "b"]).count() == 2


def test_read_text_lines_repairs_invalid_utf8(spark, tmp_path):
    # Deliberately corrupted bytes, made up for the test.
    (tmp_path / "bad.tsv").write_bytes(b"ok\tline\nbroken \xff\xfe byte\n\xc3\xa9t\xc3\xa9")
    got = rows(read_text_lines(spark, str(tmp_path / "bad.tsv")).orderBy("line_no"))
    assert got == [("bad.tsv", 1, "ok\tline"), ("bad.tsv", 2, "broken �� byte"), ("bad.tsv", 3, "été")]
