"""Column expressions for the site's text cleaning rules.

Everything here returns a ``Column`` built from Spark's own functions, so
the work stays in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's POSIX class \p{Punct}: the 32 printable ASCII characters that are
# neither letters, digits nor space: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCT_PATTERN = r"\p{Punct}"

TAB = "\t"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: str | Column) -> Column:
    """Lower-case a text column (Spark's locale-independent ``lower``)."""
    return F.lower(_col(c))


def blank_punctuation(c: str | Column) -> Column:
    """Replace each ASCII punctuation character by one space.

    Nothing is trimmed or collapsed, so ``Royals?`` becomes ``Royals `` and
    stays distinct from ``Royals``. Non-ASCII characters are left alone.
    """
    return F.regexp_replace(_col(c), ASCII_PUNCT_PATTERN, " ")


def split_fields(c: str | Column, width: int | None = None) -> Column:
    """Split a line on every tab, keeping empty fields (trailing ones too).

    With ``width`` only the first ``width`` fields are kept; short lines are
    not padded. A blank line gives ``[""]``.
    """
    parts = F.split(_col(c), TAB, -1)
    if width is None:
        return parts
    return F.slice(parts, 1, width)


def field(fields: str | Column, position: int) -> Column:
    """1-based field of a split line, NULL beyond the line's end."""
    return F.get(_col(fields), position - 1)


def nfkc(c: str | Column) -> Column:
    """Unicode NFKC normalisation.

    Spark SQL has no built-in normaliser; the ICU4J library that Spark ships
    for collations has one, reached through the built-in ``reflect`` SQL
    function so the call stays in the JVM (no Python worker round trip).
    ``compose(s, true)`` is ICU's compatibility composition, i.e. NFKC.
    """
    return F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), _col(c), F.lit(True)
    )


def name_key(c: str | Column) -> Column:
    """Spelling-insensitive key of an artist or title.

    NFKC-normalise, lower-case, turn every character that is neither a
    letter nor a digit into a space, collapse runs of spaces and trim. Case,
    punctuation, blanks and composed versus decomposed accents no longer
    split a name; a leading ``the`` still does. NULL stays NULL.
    """
    lowered = F.lower(nfkc(_col(c)))
    spaced = F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " ")
    return F.trim(spaced)
