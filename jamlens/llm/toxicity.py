"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the bag of its character n-grams (byte n-grams of the lower-cased
word with its boundaries). Each n-gram hashes to an embedding; their average
goes through a two-class linear softmax. Embeddings and softmax are trained
together in numpy, first on the average over a document's words, then on each
document's most toxic word, which is what a document is scored by. A
misspelling that was never seen shares most n-grams with known words and so
gets a similar vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.llm.columns import map_texts, read_table, slices

SIZES = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
TRAIN_ROWS = 6_000
THRESHOLD = 0.7
# Every byte that ends a word becomes a blank: ASCII other than letters and digits.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@dataclass
class ToxicityModel:
    """``weights``: the softmax logit of each n-gram bucket (embedding times
    class difference); a word's logit is their mean plus ``bias``."""

    weights: np.ndarray
    bias: float


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all word n-grams with the word each belongs to, where the
    words start, and how many words each text has."""
    parts = [b" " + (t or "").lower().encode("utf-8", "replace").translate(_WORDS) + b" " for t in texts]
    raw = np.frombuffer(b"".join(parts) + b" " * max(SIZES), np.uint8)
    blank = raw == 32
    starts = np.zeros(len(raw), bool)
    starts[1:] = ~blank[1:] & blank[:-1]
    word = np.cumsum(starts, dtype=np.int32)
    blanks = np.cumsum(blank, dtype=np.int32)
    ends = np.cumsum([len(p) for p in parts])
    until = word[ends - 1] if len(parts) else np.zeros(0, np.int32)
    wide, buckets, words = raw.astype(np.uint64), [], []
    n = len(raw) - max(SIZES)
    code = wide[:n].copy()
    for k in range(1, max(SIZES)):
        code = code * np.uint64(0x100000001B3) + wide[k : n + k]
        if k + 1 in SIZES:
            # Blanks may stand only at either end of an n-gram.
            good = np.flatnonzero(blanks[k - 1 : n + k - 1] == blanks[:n])
            mixed = (code[good] + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - 18)).astype(np.int32))
            words.append(word[good + 1] - 1)
    return np.concatenate(buckets), np.concatenate(words), np.flatnonzero(starts), np.diff(until, prepend=0)


def word_logits(model: ToxicityModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Logit of every word, and the number of words in each text."""
    buckets, words, starts, per_text = _grams(texts)
    total = np.bincount(words, weights=model.weights[buckets], minlength=len(starts))
    count = np.bincount(words, minlength=len(starts))
    return total / np.maximum(count, 1) + model.bias, per_text


def score_texts(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Probability of the toxic class for each text's most toxic word; 0 for
    texts without words."""
    logits, per_text = word_logits(model, texts)
    best = np.full(len(texts), -np.inf)
    np.maximum.at(best, np.repeat(np.arange(len(texts)), per_text), logits)
    return 1 / (1 + np.exp(-np.clip(best, -500, 500))) * np.isfinite(best)


def train(texts: list[str | None], labels: list[int], epochs: int = 50, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax on labelled texts.

    Without both classes there is nothing to learn: every text then scores 0.
    """
    y = np.asarray(labels, np.float32)
    vocabulary: dict[str, int] = {}
    refs, lengths = [], []
    for text in texts:
        own = {*(text or "").lower().encode("utf-8", "replace").translate(_WORDS).split()}
        refs += [vocabulary.setdefault(w, len(vocabulary)) for w in own]
        lengths.append(len(own))
    full = np.asarray(lengths) > 0
    if not 0 < y[full].sum() < full.sum():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -np.inf)
    y, lengths = y[full], np.asarray(lengths)[full]
    refs = np.asarray(refs, np.int32)
    doc_start = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    buckets, words, _, _ = _grams([b" ".join(vocabulary).decode("utf-8", "replace")])
    order = np.argsort(words, kind="stable")
    buckets, per_word = buckets[order], np.bincount(words, minlength=len(vocabulary))
    word_start = np.cumsum(per_word) - per_word
    share = 1 / np.maximum(per_word, 1).astype(np.float32)

    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    soft, bias = rng.normal(0, 0.5, DIMENSIONS).astype(np.float32), 0.0
    class_weight = np.where(y > 0, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum()))).astype(np.float32)
    memory = [np.zeros_like(table), np.zeros_like(soft), 0.0]
    for epoch in range(epochs):
        by_average = epoch < epochs // 3
        logit = np.add.reduceat((table @ soft)[buckets], word_start) * share
        by_ref = logit[refs]
        if by_average:
            z = np.add.reduceat(by_ref, doc_start) / lengths * 10 + bias
        else:
            best = np.flatnonzero(by_ref == np.repeat(np.maximum.reduceat(by_ref, doc_start), lengths))
            picked = refs[best[np.searchsorted(best, doc_start)]]
            z = logit[picked] + bias
        error = ((1 / (1 + np.exp(-np.clip(z, -50, 50))) - y) * class_weight).astype(np.float32)
        if by_average:
            pull = np.bincount(refs, weights=np.repeat(error * 10 / lengths, lengths), minlength=len(per_word))
        else:
            pull = np.bincount(picked, weights=error, minlength=len(per_word))
        touched = np.flatnonzero(pull)
        at = np.concatenate([np.arange(word_start[w], word_start[w] + per_word[w]) for w in touched]) if not by_average else slice(None)
        each = np.repeat((pull * share)[touched], per_word[touched]) if not by_average else np.repeat(pull * share, per_word)
        by_bucket = np.bincount(buckets[at], weights=each, minlength=BUCKETS).astype(np.float32)
        for i, (value, slope) in enumerate(((table, by_bucket[:, None] * soft), (soft, by_bucket @ table))):
            memory[i] += slope * slope
            value -= 0.3 * slope / (np.sqrt(memory[i]) + 1e-3)
        memory[2] += float(error.sum()) ** 2
        bias -= 0.3 * float(error.sum()) / (memory[2] ** 0.5 + 1e-3)
    return ToxicityModel((table @ soft).astype(np.float32), bias)


def held_out(doc_id) -> F.Column:
    """Rows kept out of training: one id in three, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_toxicity(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Train on labelled documents outside the held-out third.

    At most ``train_rows`` rows reach the driver, a third of them toxic where
    there are as many, chosen by a hash of their ids.
    """
    known = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .dropDuplicates(["doc_id"])
    )
    order = F.xxhash64("doc_id")
    picked = (
        known.filter("label = 1").orderBy(order, "doc_id").limit(train_rows // 3)
        .unionByName(known.filter("label = 0").orderBy(order, "doc_id").limit(train_rows - train_rows // 3))
    )
    # picked holds at most train_rows short rows, whatever the corpus size.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return train(rows["text"].tolist(), rows["label"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document, from its whole text.

    Null and empty texts score 0. Rows are scored one by one, so repeated
    rows give repeated results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(ids: list, texts: list) -> dict:
        found = score_texts(shared.value, texts)
        return {"doc_id": ids, "score": found, "predicted": (found >= threshold).astype(np.int32)}

    return map_texts(docs, score, "doc_id bigint, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                yield part.filter(pa.array(score_texts(shared.value, part.column(at).to_pylist()) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity: ``(doc_id, held_out, score, predicted)``."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, base_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
