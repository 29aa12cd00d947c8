"""Removal of byte strings that an earlier document holds too.

Every string of ``LENGTH`` bytes is a suffix of its document, cut at that
length. Equal suffixes are found by sorting them, in four steps:

1. Each suffix gets a key: the smallest hash of its ``ANCHOR``-byte strings.
   Neighbouring suffixes mostly share theirs and form a *piece*. Equal suffixes
   have equal keys, so keys in one document only need no sorting.
2. Pieces are put in order of key, content and document. A piece that an earlier
   document holds whole is repeated as it stands; the rest is cut out of the
   texts and brought together by key.
3. Each task sorts its suffixes deep-shallow: multikey quicksort orders them by
   their first ``SHALLOW`` bytes, and blind tries order the groups still equal.
   Runs of equal suffixes are repeated in all but their first document.
4. The repeated strings' places return to their documents.

Suffixes under a key with very many pieces are spread by their own content.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.llm.columns import read_table, small
from jamlens.session import scratch_dir

LENGTH = 50
ANCHOR = 18
SHALLOW = 16
# Suffixes hashed or sorted at a time, and pieces a key may have in one task.
STEP = 400_000
WIDE = 2_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    n = STEP + LENGTH
    return np.cumprod(np.full(n, _BASE)), np.cumprod(np.full(n, np.uint64(pow(int(_BASE), -1, 1 << 64))))


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each row begins (and the last ends)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def pieces(text: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(key, content, begin, n)`` of runs of ``n`` suffixes with equal keys."""
    power, back = _powers()
    for lo in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, STEP):
        part = text[lo : min(lo + STEP + LENGTH - 1, int(offsets[-1]))]
        n = len(part) - LENGTH + 1
        run = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[part] * power[: len(part)])])
        key = _mix((run[ANCHOR:] - run[:-ANCHOR]) * back[: len(part) - ANCHOR + 1])
        span, width = 1, LENGTH - ANCHOR + 1
        while span < width:  # the minimum of twice as many strings each time
            more = min(span, width - span)
            key, span = np.minimum(key[:-more], key[more:]), span + more
        fits = np.ones(n, bool)
        near = offsets[np.searchsorted(offsets, lo, "right") : np.searchsorted(offsets, lo + len(part), "left") + 1] - lo
        over = (near[:, None] - np.arange(1, LENGTH)).ravel()
        fits[over[(over >= 0) & (over < n)]] = False
        new = np.ones(n + 1, bool)
        new[1:n] = (key[1:] != key[:-1]) | (fits[1:] != fits[:-1])
        new[near[near < n]] = True
        edge = np.flatnonzero(new)
        begin, size = edge[:-1], np.diff(edge)
        keep = fits[begin]
        begin, size = begin[keep], size[keep]
        content = _mix((run[begin + size + LENGTH - 1] - run[begin]) * back[begin] + size.astype(np.uint64))
        yield key[begin].view(np.int64), content.view(np.int64), begin + lo, size


def _all_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, offsets = _text_bytes(batch.column(2))
        ids, copies = (np.asarray(batch.column(i)) for i in (0, 1))
        for key, content, begin, n in pieces(text, offsets):
            row = np.searchsorted(offsets, begin, "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, content, ids[row], copies[row], begin - offsets[row], n)], PIECE)


PIECE = ["key", "content", "doc_id", "copy", "at", "n"]


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces, in order, that an earlier document holds whole (without a key), and those to sort.

    Keys at a batch's edges may go on in another batch. Theirs are sorted in any
    case, which finds what was not seen here.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        key, content, doc = (np.asarray(batch.column(i)) for i in range(3))
        new_key = np.diff(key, prepend=~key[:1]) != 0
        new = new_key | (np.diff(content, prepend=~content[:1]) != 0)
        of_key, of_piece = np.cumsum(new_key) - 1, np.cumsum(new) - 1
        whole = doc > doc[new][of_piece]
        begins = np.flatnonzero(new_key)
        mixed = (np.add.reduceat(new, begins) > 1) & (np.minimum.reduceat(doc, begins) < np.maximum.reduceat(doc, begins))
        mixed[[0, -1]] = True
        keep = whole | mixed[of_key]
        columns = [pa.array(key, mask=whole), *(batch.column(i) for i in range(2, 6))]
        yield pa.RecordBatch.from_arrays(columns, ["key", *PIECE[2:]]).filter(pa.array(keep))


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Every place of the given ranges, one range after the other."""
    ends = np.cumsum(size)
    return np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, doc_id, copy, at, bytes)`` of the pieces asked for in each text.

    Each suffix under a wide key is a row of its own, keyed by its content. Of
    equal ones met here only the first document's is sorted; the others are
    repeated, which a row without bytes says.
    """
    for batch in batches:
        text, offsets = _text_bytes(batch.column(2))
        asked = batch.column(3)
        row = np.repeat(np.arange(batch.num_rows), np.asarray(asked.value_lengths()))
        key, at, n, wide = (np.asarray(f) for f in asked.flatten().flatten())
        ids, copies = (np.asarray(batch.column(i)) for i in (0, 1))
        order = np.flatnonzero(~wide)
        for part in np.array_split(order, len(order) * 64 // STEP + 1):
            size = n[part] + LENGTH - 1
            cut = _binary(text[_ranges(offsets[row[part]] + at[part], size)], size)
            yield pa.RecordBatch.from_arrays([pa.array(key[part]), pa.array(ids[row[part]]), pa.array(copies[row[part]]), pa.array(at[part]), cut], CUT)
        for part in np.array_split(np.flatnonzero(wide), int(n[wide].sum()) * LENGTH // (8 * STEP) + 1):
            own, place = np.repeat(row[part], n[part]), _ranges(at[part], n[part])
            cut = text[_ranges(offsets[own] + place, np.full(len(own), LENGTH))]
            power, _ = _powers()
            code = _mix((_CODES[cut.reshape(-1, LENGTH)] * power[:LENGTH]).sum(1, dtype=np.uint64))
            order = np.lexsort((ids[own], code))
            first = np.diff(code[order], prepend=~code[order][:1]) != 0
            again = np.zeros(len(own), bool)
            if len(own):
                again[order] = ids[own][order] > ids[own][order][first][np.cumsum(first) - 1]
            code[again] += _mix(place[again].astype(np.uint64))
            cut = pa.array(_binary(cut, np.full(len(own), LENGTH)).to_pylist(), pa.binary(), mask=again)
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(ids[own]), pa.array(copies[own]), pa.array(place), cut], CUT)


CUT = ["key", "doc_id", "copy", "at", "bytes"]


def _words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as a number that sorts as they do."""
    return np.ndarray(len(text) - 7, ">u8", text, strides=(1,))[at].astype(np.uint64)


def _quicksort(text: np.ndarray, order: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group of suffixes by its first ``SHALLOW`` bytes, in place.

    Multikey quicksort, eight bytes at a time, splitting all groups at once:
    the part equal to the pivot moves on to the next bytes, the other two stay.
    Returns the groups that are equal so far.
    """
    depth, equal = np.zeros(len(begin), np.int64), []
    while len(begin):
        place = _ranges(begin, size)
        suffix, starts = order[place], np.cumsum(size) - size
        word = _words(text, suffix + np.repeat(depth, size))
        pivot = np.repeat(word[starts + size // 2], size)
        sides = [word < pivot, word == pivot, word > pivot]
        counts = np.stack([np.add.reduceat(side, starts, dtype=np.int64) for side in sides], 1)
        begins = begin[:, None] + np.cumsum(counts, 1) - counts
        for k, side in enumerate(sides):
            order[_ranges(begins[:, k], counts[:, k])] = suffix[side]
        depth = np.stack([depth, depth + 8, depth], 1).ravel()
        begin, size = begins.ravel(), counts.ravel()
        done = (size > 1) & (depth >= SHALLOW)
        equal.append((begin[done], size[done]))
        more = (size > 1) & (depth < SHALLOW)
        begin, size, depth = begin[more], size[more], depth[more]
    return tuple(np.concatenate(c) for c in zip(*equal)) if equal else (begin, size)


# The least numbers that need two to eight bytes.
_BYTE_ENDS = np.uint64(256) ** np.arange(1, 8, dtype=np.uint64)


def _blind_tries(text: np.ndarray, order: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort groups of suffixes with equal beginnings, in place.

    A trie node knows only where its suffixes first differ and branches on that
    byte; what lies before isn't looked at again. All tries grow a level at a
    time. Returns the leaves with several suffixes: those equal to the end.
    """
    words, leaves = [*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8], []
    while len(begin):
        place = _ranges(begin, size)
        suffix, starts = order[place], np.cumsum(size) - size
        first = np.repeat(suffix[starts], size)
        skip = np.full(len(suffix), LENGTH)
        left = np.arange(len(suffix))
        for at in words:
            differ = _words(text, suffix[left] + at) ^ _words(text, first[left] + at)
            found = differ != 0
            skip[left[found]] = at + 7 - np.searchsorted(_BYTE_ENDS, differ[found], "right")
            left = left[~found]
        branch = np.minimum.reduceat(skip, starts)
        leaf = branch == LENGTH
        leaves.append((begin[leaf], size[leaf]))
        inner = np.repeat(~leaf, size)
        group = np.repeat(np.arange(len(begin)), size)[inner]
        code = group * 256 + text[suffix[inner] + branch[group]]
        by = np.argsort(code, kind="stable")
        spots = place[inner]
        order[spots] = suffix[inner][by]
        edge = np.flatnonzero(np.diff(code[by], prepend=-1))
        size = np.diff(edge, append=len(by))
        begin = spots[edge] if len(edge) else edge
        begin, size = begin[size > 1], size[size > 1]
    return tuple(np.concatenate(c) for c in zip(*leaves)) if leaves else (begin, size)


def sort_suffixes(text: np.ndarray, suffixes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``LENGTH`` bytes within ascending ``groups``.

    Returns the ordered suffixes' indices, and whether each begins a run of
    equal ones.
    """
    order = suffixes.copy()
    begin = np.flatnonzero(np.diff(groups, prepend=-1))
    size = np.diff(begin, append=len(groups))
    several = size > 1
    leaves, sizes = _blind_tries(text, order, *_quicksort(text, order, begin[several], size[several]))
    first = np.ones(len(order), bool)
    first[_ranges(leaves + 1, sizes - 1)] = False
    index = np.empty(int(suffixes.max(initial=0)) + 1, np.int64)
    index[suffixes] = np.arange(len(suffixes))
    return index[order], first


def _sorted_repeats(table: pa.Table) -> pa.RecordBatch:
    """``(doc_id, copy, begin, end)`` of repeated bytes in pieces ordered by key."""
    text, offsets = _text_bytes(table.column("bytes").combine_chunks())
    size = np.diff(offsets) - LENGTH + 1
    key, doc, copy, at = (table.column(c).to_numpy() for c in CUT[:4])
    known = size < 1  # rows without bytes
    size[known] = 0
    piece = np.repeat(np.arange(len(size)), size)
    suffix = _ranges(offsets[:-1], size)
    repeated = np.zeros(len(suffix), bool)
    if len(suffix):
        index, first = sort_suffixes(text, suffix, (np.cumsum(np.diff(key, prepend=~key[:1]) != 0) - 1)[piece])
        docs = doc[piece[index]]
        earliest = np.minimum.reduceat(docs, np.flatnonzero(first))[np.cumsum(first) - 1]
        repeated[index] = docs > earliest
    begins = repeated & ~(np.concatenate([[False], repeated[:-1]]) & (np.diff(piece, prepend=-1) == 0))
    ends = repeated & ~(np.concatenate([repeated[1:], [False]]) & (np.diff(piece, append=-1) == 0))
    own = piece[begins]
    shift = at[own] - offsets[own]
    rows = np.concatenate([own, np.flatnonzero(known)])
    begin = np.concatenate([suffix[begins] + shift, at[known]])
    end = np.concatenate([suffix[ends] + shift + LENGTH, at[known] + LENGTH])
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[rows], copy[rows], begin, end)], ["doc_id", "copy", "begin", "end"])


def _sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of one key after another, many keys at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > 4 * STEP:
            table = pa.Table.from_batches(held)
            key = table.column("key").to_numpy()
            done = int(np.searchsorted(key, key[-1]))
            if done:
                yield _sorted_repeats(table.slice(0, done))
            held = table.slice(done).to_batches()
            size = sum(b.nbytes for b in held) if done else 0
    if held:
        yield _sorted_repeats(pa.Table.from_batches(held))


def _versions(docs: DataFrame) -> DataFrame:
    """``(doc_id, copy, text)``; ``copy`` is 0, or tells apart different texts under one id."""
    code = F.xxhash64("text")
    several = docs.groupBy("doc_id").agg(F.count("*").alias("n"), F.min(code).alias("a"), F.max(code).alias("b")).filter("n > 1 and a != b").select("doc_id")
    if several.isEmpty():
        return docs.select("doc_id", F.lit(0).cast("bigint").alias("copy"), "text")
    several = several.withColumn("several", F.lit(True))
    return docs.join(several, "doc_id", "left").select("doc_id", F.when(F.col("several"), code).otherwise(0).alias("copy"), "text")


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """``(doc_id, copy, begin, end)``: bytes of strings that a smaller ``doc_id`` holds too.

    Takes the rows of ``_versions``. Spans may overlap.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "repeated-passages")
    long_texts = docs.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    shape = "key bigint, content bigint, doc_id bigint, copy bigint, at bigint, n bigint"
    found = long_texts.mapInArrow(_all_pieces, shape).repartitionByRange("key", "content", "doc_id").sortWithinPartitions("key", "content", "doc_id")
    found.mapInArrow(_judged, "key bigint, doc_id bigint, copy bigint, at bigint, n bigint").write.parquet(f"{folder}/pieces")
    judged = spark.read.parquet(f"{folder}/pieces")
    whole = judged.filter("key is null").select("doc_id", "copy", F.col("at").alias("begin"), (F.col("at") + F.col("n") + LENGTH - 1).alias("end"))

    asked = judged.filter("key is not null")
    wide = asked.groupBy("key").count().filter(F.col("count") > WIDE).select("key", F.lit(True).alias("wide"))
    wide.write.parquet(f"{folder}/wide")
    asked = asked.join(small(spark.read.parquet(f"{folder}/wide")), "key", "left").groupBy("doc_id", "copy").agg(
        F.collect_list(F.struct("key", "at", "n", F.coalesce("wide", F.lit(False)).alias("wide"))).alias("asked")
    )
    cuts = long_texts.join(asked, ["doc_id", "copy"]).select("doc_id", "copy", "text", "asked").mapInArrow(_cut_out, "key bigint, doc_id bigint, copy bigint, at bigint, bytes binary")
    in_order = cuts.repartition("key").sortWithinPartitions("key")
    return whole.unionByName(in_order.mapInArrow(_sorted, "doc_id bigint, copy bigint, begin bigint, end bigint"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, offsets = _text_bytes(batch.column(1))
        kept, removed, spans = [], [], []
        for i, gone in enumerate(batch.column(2)):
            own = text[offsets[i] : offsets[i + 1]]
            if gone.is_valid:
                begin, end = (np.asarray(f) for f in gone.values.flatten())
                step = np.bincount(begin, minlength=len(own) + 1) - np.bincount(end, minlength=len(own) + 1)
                stays = np.cumsum(step)[:-1] == 0
                spans.append(int(np.count_nonzero(np.diff(stays.astype(np.int8), prepend=1) == -1)))
                own = own[stays]
            else:
                spans.append(0)
            removed.append(int(offsets[i + 1] - offsets[i]) - len(own))
            kept.append(own.tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["doc_id", "kept", "n_removed", "n_spans"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, kept, n_removed, n_spans)`` for every row of ``docs``.

    ``kept`` holds the text's UTF-8 bytes without every string of ``LENGTH``
    bytes that also starts in a document with a smaller ``doc_id``, as the texts
    came; ``n_spans`` counts the runs removed. A cut may fall inside a character.

    Null texts count as empty, and texts under ``LENGTH`` bytes stay whole. Rows
    that repeat a ``doc_id`` lose nothing to each other. Rows without an id stay
    whole and take nothing from others. Other columns aren't read.
    """
    docs = _versions(docs.select("doc_id", "text"))
    gone = repeated_bytes(docs).groupBy("doc_id", "copy").agg(F.collect_list(F.struct("begin", "end")).alias("gone"))
    return docs.join(gone, ["doc_id", "copy"], "left").select("doc_id", "text", "gone").mapInArrow(_without, "doc_id bigint, kept binary, n_removed bigint, n_spans bigint")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, removed bytes and checksum of every document without its repeated passages."""
    kept = drop_repeated_passages(read_table(spark, base_dir, "documents"))
    return kept.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
