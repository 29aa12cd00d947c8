"""The original line parser's cases and the cleaning expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from jamlens.functions.text import blank_punctuation, name_key
from jamlens.functions.values import link_host, parse_creation_date

from .conftest import line_table, rows

JAM_CASES = [
    # Field rules: two fields for a user, three for an artist, four for a title; more don't matter.
    ("id-1\tsomeone\tSigur Rós\tHoppípolla (live)", ("id 1", "someone", "Sigur Rós", "Hoppípolla  live ")),
    ("id-1\tsomeone\tSigur Rós", ("id 1", "someone", "Sigur Rós", None)),
    ("x\ty\tAC/DC\tT.N.T.\tyesterday\t\t\ta tab too many", ("x", "y", "AC DC", "T N T ")),
    ("J\tU", ("J", "U", None, None)),
    ("\t" * 13, ("", "", "", "")),
    ("", ("", None, None, None)),
]
LIKE_CASES = [
    ("U\tJ", ("U", "J")),
    ("U\t", ("U", "")),
    ("U", ("U", None)),
    ("a fan\tid-1\t2012-05-01", ("a fan", "id-1")),
    ("", ("", None)),
]


def test_blank_punctuation_is_ascii_only(spark):
    text = "a!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~b ¿¡«»"
    got = spark.range(1).select(blank_punctuation(F.lit(text))).first()[0]
    assert got == "a" + " " * 32 + "b ¿¡«»"


def test_name_key_merges_spelling_variants(spark):
    # Decomposed accents, full-width forms, case, punctuation and blanks.
    variants = ["  Café-Tacuba!! ", "café tacuba", "ＣＡＦÉ  TACUBA?", "\"Café Tacuba\""]
    got = {r[0] for r in spark.createDataFrame([(v,) for v in variants], "s string").select(name_key("s")).collect()}
    assert got == {"café tacuba"}


def test_name_key_matches_python_nfkc(spark):
    samples = ["Ｒｏｙａｌｓ", "ﬁre", "Ørñu & the ghosts", "かくさ ぜち", "Mötley Crüe", "ǘ", "Å", "x²"]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in samples], "s string").select(name_key("s")).collect()]
    import re

    expected = [
        re.sub(r"\s+", " ", "".join(c if c.isalnum() else " " for c in unicodedata.normalize("NFKC", s).lower())).strip()
        for s in samples
    ]
    assert got == expected


def test_parse_creation_date(spark):
    cases = [
        ("2013-05-12", "2013-05-12"),
        ("2013-05-12 10:11:12", "2013-05-12"),
        ("2013-02-30", None),
        ("0000-00-00", None),
        ("12/05/2013", None),
        ("yesterday", None),
        ("", None),
        ("2013-05-12x", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string").select(parse_creation_date("s").cast("string"))
    assert [r[0] for r in df.collect()] == [e for _, e in cases]


def test_link_host(spark):
    cases = [
        ("http://m.Tube.example.net/watch?v=x", "m.tube.example.net"),
        ("HTTPS://clips.example:8080/x", "clips.example"),
        ("http://host?q=1", "host"),
        ("http://host#frag", "host"),
        ("ftp://nope/x", ""),
        ("clips.example/watch", ""),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string").select(link_host("s"))
    assert [r[0] for r in df.collect()] == [e for _, e in cases]


def test_ingest_reasons_and_typing(spark):
    from jamlens.operators import ingest

    a, b = "A" * 32, "b" * 32
    lines = [
        "jam_id\tuser_id\tartist\ttitle\tcreation_date\tlink\ttrack_uri",
        f" {a} \t{b}\tArtist \tTitle\t2013-02-30\t\t",
        f"{a}\t{b}\tx\ty\t2013-02-03 10:00:00\thttp://h/x\tmusic:track:1\t",
        f"{a}\t{b}\tx\ty\t2013-02-03\t\t\textra",
        f'"{a}"\t"{b}"\t"x"\t"y"\t"2013-02-03"\t""\t""',
        "",
        f"{a}\t{b}",
    ]
    result = ingest.ingest_jam_lines(line_table(spark, lines))
    valid = sorted(rows(result.valid.select("line_no", "jam_id", "artist", F.col("creation_date").cast("string"), "link")))
    assert valid == [(2, "a" * 32, "Artist ", None, None), (3, "a" * 32, "x", "2013-02-03", "http://h/x")]
    bad = sorted(rows(result.quarantine.select("line_no", "reason")))
    assert bad == [(4, "field_count"), (5, "bad_id"), (6, "field_count"), (7, "field_count")]
