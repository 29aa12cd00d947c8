"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to secret-sounding names, access keys and long
hexadecimal runs. For any other long token two character Markov models, one of
random strings and one of ordinary identifiers, give the log-likelihood ratio
of its transitions; a token that random strings explain better is reported too.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.llm.columns import map_texts, read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
SYMBOLS = string.ascii_letters + string.digits + "+/_=-"
LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Mean log-likelihood ratio per character from which a token counts as random.
LEAST_RATIO = 0.5
SAMPLE_DOCS = 2_000

Span = tuple[int, int, str]


def known_secrets(text: str) -> list[Span]:
    """``(start, end, kind)`` of the known forms, end exclusive."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        # Short values are dropped only after matching: they still use up their text.
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


class RandomnessModel:
    """Log-likelihood ratio of two first-order character models."""

    def __init__(self, samples: list[tuple[str, int]]):
        """``samples``: ``(token, label)``, label 1 for random strings."""
        self.code = np.full(128, len(SYMBOLS), np.int64)
        self.code[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
        n = len(SYMBOLS) + 1
        counts = np.full((2, n, n), 0.5)
        for token, label in samples:
            codes = self._codes(token)
            np.add.at(counts[label], (codes[:-1], codes[1:]), 1)
        logs = np.log(counts / counts.sum(axis=2, keepdims=True))
        self.ratio = logs[1] - logs[0]

    def _codes(self, token: str) -> np.ndarray:
        return self.code[np.frombuffer(token.encode("ascii", "replace"), np.uint8) & 127]

    def score(self, token: str) -> float:
        """Mean ratio per transition; above 0 random strings explain it better."""
        codes = self._codes(token)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def labelled_samples(words: list[str], n: int = 20_000, seed: int = 11) -> list[tuple[str, int]]:
    """Random strings over the alphabets that keys use, and ordinary
    identifiers built from ``words`` in the usual styles."""
    rng = random.Random(seed)
    words = sorted({w for w in words if w.isascii() and w.isalpha()}) or ["the", "value", "name", "index", "count"]
    alphabets = (SYMBOLS[:62], SYMBOLS[:64], string.ascii_uppercase + string.digits, "0123456789abcdef", string.ascii_lowercase + string.digits)
    styles = (
        "_".join, "-".join, "".join, "/".join,
        lambda own: "".join(w.capitalize() for w in own), lambda own: "_".join(own).upper(),
        lambda own: f"{'_'.join(own)}_{rng.randrange(3000)}", lambda own: rng.choice("=-_") * rng.randrange(10, 60),
    )
    samples = []
    for _ in range(n):
        samples.append(("".join(rng.choices(rng.choice(alphabets), k=rng.randrange(20, 60))), 1))
        samples.append((rng.choice(styles)([rng.choice(words).lower() for _ in range(rng.randrange(2, 6))]), 0))
    return samples


def fit_randomness(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> RandomnessModel:
    """Train on generated random strings and on identifiers made of the words
    of at most ``sample_docs`` documents, chosen by a hash of their ids."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    words = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select(F.explode(F.split("text", "[^A-Za-z]+")).alias("word")).filter("length(word) between 2 and 30")
        .distinct().orderBy(F.xxhash64("word")).limit(50_000).toPandas()
    )
    return RandomnessModel(labelled_samples(words["word"].tolist()))


def all_secrets(text: str, model: RandomnessModel) -> list[Span]:
    """Known forms and the random-looking tokens that overlap none of them, in order."""
    found = sorted(known_secrets(text))
    starts = [a for a, _, _ in found]
    # The furthest end among the first n known spans.
    ends = list(accumulate((b for _, b, _ in found), max, initial=0))
    for m in LONG_TOKEN.finditer(text):
        a, b = m.span()
        if ends[bisect_left(starts, b)] <= a and model.score(m[0]) >= LEAST_RATIO:
            found.append((a, b, "random"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """``(doc_id, found)`` for every row, ``found`` holding ``(start, end,
    kind)`` in code points, sorted by start and then kind.

    Null texts count as empty, and repeated rows are scanned each. Random-looking tokens are added where they don't
    overlap a known form. Spans may overlap between kinds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def spans(text: str) -> list[dict]:
        return [{"start": a, "end": b, "kind": kind} for a, b, kind in all_secrets(text, shared.value)]

    return map_texts(
        docs, lambda ids, texts: {"doc_id": ids, "found": [spans(t or "") for t in texts]},
        "doc_id bigint, found array<struct<start: bigint, end: bigint, kind: string>>",
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = read_table(spark, base_dir, "documents")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_secrets(docs, fit_randomness(docs)).select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
    )
