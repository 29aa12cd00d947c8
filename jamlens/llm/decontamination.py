"""Removal of benchmark passages from training documents.

The items' normalised words build a generalised suffix automaton. A document's
words stream through it; at each word the automaton's state gives the longest
match that ends there. Where a match covers a whole window of an item, the
window's words are hit. Hit spans are cut out of the text, and documents that
consist of hits beyond a coverage limit go altogether.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jamlens.llm.columns import map_texts, read_table, slices

WINDOW = 10
MAX_COVERAGE = 0.5
# Words of benchmark text in one automaton; more items make more automata,
# which a task builds and uses one after another.
AUTOMATON_WORDS = 300_000
# Words are runs of ASCII letters and digits and of any character beyond ASCII.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORDS).split()


class Automaton:
    """Suffix automaton of items given as ``(ids, words)``.

    ``up[state]`` is the nearest state, itself or along suffix links, whose
    string is a window; ``windows[state]`` has that window's length and items.
    """

    def __init__(self, items: list[tuple[list[str], list[bytes]]], window: int = WINDOW):
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.windows: dict[int, tuple[int, set[str]]] = {}
        self.least = min((min(window, len(words)) for _, words in items), default=window)
        coded = [[self.codes.setdefault(w, len(self.codes)) for w in words] for _, words in items]
        for item in coded:
            last = 0
            for c in item:
                last = self._extend(last, c)
        for (ids, _), item in zip(items, coded):
            size, state = min(window, len(item)), 0
            for i, c in enumerate(item):
                state = self.next[state][c]
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.windows.setdefault(at, (size, set()))[1].update(ids)
        self.up = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.up[state] = state if state in self.windows else self.up[self.link[state]]

    def _extend(self, last: int, c: int) -> int:
        """The state of ``last``'s string followed by ``c``, added if new."""
        known = self.next[last].get(c)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = -1
        if known is None:
            new = self._add({}, self.length[last] + 1, 0)
            at = last
            while at != -1 and c not in self.next[at]:
                self.next[at][c] = new
                at = self.link[at]
            if at == -1:
                return new
            last, known = at, self.next[at][c]
            if self.length[known] == self.length[at] + 1:
                self.link[new] = known
                return new
        # The known state also stands for longer strings: split it.
        copy = self._add(dict(self.next[known]), self.length[last] + 1, self.link[known])
        at = last
        while at != -1 and self.next[at].get(c) == known:
            self.next[at][c] = copy
            at = self.link[at]
        self.link[known] = copy
        if new == -1:
            return copy
        self.link[new] = copy
        return new

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def scan(self, words: list[bytes], hit: np.ndarray, found: set[str]) -> None:
        """Mark the words of ``words`` inside windows and collect their items."""
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        # A match lies within a run of words that the items use at all.
        edges = np.flatnonzero(np.diff(codes >= 0, prepend=False, append=False))
        for begin, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2))[:, 0] >= self.least]:
            state = length = 0
            for i, c in enumerate(codes[begin:end].tolist(), int(begin) + 1):
                while state and c not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if c not in self.next[state]:
                    continue
                state, length = self.next[state][c], length + 1
                at = self.up[state]
                while at > 0:
                    size, ids = self.windows[at]
                    if length >= size:
                        hit[i - size : i] = True
                        found |= ids
                    at = self.up[self.link[at]]


class Benchmark:
    """The items' words in portions; each task builds a portion's automaton
    when it needs it and holds one at a time."""

    def __init__(self, items: Iterator[tuple], window: int = WINDOW):
        self.window, self.portions, self._built = window, [], (None, None)
        texts: dict[tuple[bytes, ...], list[str]] = {}
        n = 0

        def close() -> None:
            self.portions.append([(ids, list(words)) for words, ids in texts.items()])
            texts.clear()

        for item_id, text in items:
            words = words_of(text)
            # Very long items continue in the next piece without losing a window.
            for begin in range(0, max(1, len(words) - window + 1), AUTOMATON_WORDS):
                piece = tuple(words[begin : begin + AUTOMATON_WORDS + window - 1])
                if piece:
                    texts.setdefault(piece, []).extend([] if item_id is None else [str(item_id)])
                    n += len(piece)
                if n > AUTOMATON_WORDS:
                    close()
                    n = 0
        if texts:
            close()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_built": (None, None)}

    def find(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[set[str]]]:
        """Per text, which of its words are hit, and by which items."""
        words = [words_of(t) for t in texts]
        hits, found = [np.zeros(len(w), bool) for w in words], [set() for _ in words]
        for k, items in enumerate(self.portions):
            if self._built[0] != k:
                self._built = (k, Automaton(items, self.window))
            for own, hit, ids in zip(words, hits, found):
                self._built[1].scan(own, hit, ids)
        return hits, found


def load_benchmark(items: DataFrame, window: int = WINDOW) -> Benchmark:
    """Read ``(item_id, text)`` rows; null and wordless texts have no windows,
    and items without an id hit words but are not listed."""
    return Benchmark(((r[0], r[1]) for r in items.select("item_id", "text").toLocalIterator()), window)


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the
    items found (``items``, sorted as strings). Null texts have no words."""
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)

    def find(ids: list, texts: list) -> dict:
        hits, found = shared.value.find(texts)
        return {"doc_id": ids, "n_words": [len(h) for h in hits], "n_hit": [int(h.sum()) for h in hits], "items": [sorted(f) for f in found]}

    return map_texts(docs, find, "doc_id bigint, n_words bigint, n_hit bigint, items array<string>")


def cut_words(text: str, hit: np.ndarray) -> str:
    """``text`` without its runs of hit words and what stands between them."""
    spans = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
    kept, at = [], 0
    for begin, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at : spans[begin][0]])
        at = spans[end - 1][1]
    return "".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: Benchmark, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    Documents with more than ``max_coverage`` of their words hit go; all
    others keep their row and other columns, and those without hits their text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                texts = part.column(at).to_pylist()
                hits, _ = shared.value.find(texts)
                new = [cut_words(t, h) if h.any() else t for t, h in zip(texts, hits)]
                columns = [pa.array(new, c.type) if i == at else c for i, c in enumerate(part.columns)]
                keep = pa.array([h.sum() <= max_coverage * len(h) for h in hits], pa.bool_())
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema).filter(keep)

    return docs.mapInArrow(clean, docs.schema)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    from pyspark.sql import functions as F

    found = find_contamination(read_table(spark, base_dir, "documents"), load_benchmark(read_table(spark, base_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
