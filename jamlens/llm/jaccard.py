"""Exact n-gram Jaccard self-join of documents, by universe partition.

The universe of 5-word shingles is hashed into segments, with a number of
segments per band of set sizes. Two sets within the similarity limit differ in
at most ``H`` shingles, so at most ``H`` segments differ: a set with more than
``H`` filled segments shares at least one of them, unchanged, with every
partner. Each filled segment is therefore an index key, and equal keys give
the candidates, which are verified exactly.

Cost decides what is indexed. Shingles that very many documents contain (a
common line or passage) are first left out of the universe; only documents
that have too little else are also indexed by all their shingles. A set with
more than ``H`` segments of two shingles or more leaves out those of one, which
unrelated texts share most often, and so on for larger ones. Sets of 4 to 7
shingles are indexed whole plus their one-deletion neighbourhood instead.

Large buckets are never expanded into all pairs. Their members are compared
with a few pivots, and members that are still in different components
afterwards are compared with each other unless the triangle inequality of the
Jaccard distance or their numbers of rare shingles rule a link out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamlens.llm.columns import cut, map_texts, read_table, slices, small
from jamlens.llm.components import components

WORDS = 5
SIMILARITY = 80  # per cent
ALL_PAIRS_UP_TO = 16
PIVOTS = 8
# A shingle is common when at least COMMON_LEAST documents contain it. The list
# of them is bounded by COMMON_MOST, the most common first; it decides what the
# index costs, never what is found.
COMMON_LEAST, COMMON_MOST = 10, 1 << 20
# Marks a set at a key's rim; the bits below hold its number of rare shingles.
RIM = 1 << 30
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _B
    x = (x ^ (x >> np.uint64(29))) * _C
    return x ^ (x >> np.uint64(32))


_CODES = _mix(np.arange(1, 257, dtype=np.uint64) * _A)
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base, and of its inverse."""
    return np.cumprod(np.full(n, _A)), np.cumprod(np.full(n, np.uint64(pow(int(_A), -1, 1 << 64))))


def _word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A-Z in lower case, and each text's number of words.

    The hash is a polynomial in the word's bytes: a difference of running sums,
    moved back to the first power.
    """
    parts = [(t or "").encode("utf-8", "replace").lower() + b" " for t in texts]
    raw = np.frombuffer(b" " + b"".join(parts), np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[raw]))
    begin, end = edges[::2] + 1, edges[1::2] + 1
    power, back = _powers(1 << len(raw).bit_length())
    run = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[raw] * power[: len(raw)])])
    until = np.searchsorted(begin, np.cumsum([len(p) for p in parts]), side="right")
    return _mix((run[end] - run[begin]) * back[begin]), np.diff(until, prepend=0)


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every text's distinct shingles, text after text, and
    the size of each set. Fewer than five words make one shingle."""
    if not texts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words, counts = _word_hashes(texts)

    def joined(words: np.ndarray, size: int) -> np.ndarray:
        n = max(0, len(words) - size + 1)
        code = words[:n] * np.uint64(size)
        for k in range(1, size):
            code = code * _A + words[k : n + k]
        return _mix(code)

    every, sets, at = joined(words, WORDS), [], 0
    for n in counts.tolist():
        own = np.sort(every[at : at + n - WORDS + 1] if n >= WORDS else joined(words[at : at + n], n) if n else words[:0])
        sets.append(own[np.diff(own, prepend=~own[:1]) != 0])
        at += n
    return np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))


def _bands() -> tuple[np.ndarray, np.ndarray]:
    """Largest set size of each band, and its number of segments: for nearly
    every set, more of them hold two shingles or more than a pair may differ in."""
    tops = [3, 7]
    while tops[-1] < 1 << 40:
        tops.append(tops[-1] * 100 // SIMILARITY + 1)
    top = np.asarray(tops)
    return top, np.where(top <= 7, 1, (0.265 * top + np.sqrt(top)).astype(np.int64) + 8)


TOPS, SEGMENTS = _bands()


def _segment_keys(shingles, owner, band, segments, level) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One key per filled segment and set, a hash of its shingles, with the
    set and the number of shingles."""
    if not len(shingles):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    slot = ((shingles * _A) >> np.uint64(20)).astype(np.int64) % segments[owner]
    place = owner * (int(segments.max()) + 1) + slot
    order = np.argsort(place)
    first = np.flatnonzero(np.diff(place[order], prepend=-1))
    total = np.add.reduceat(_mix(shingles)[order], first)
    at = order[first]
    tag = (band[owner[at]] * 4 + level).astype(np.uint64) * _C + slot[at].astype(np.uint64) * _B
    return _mix(total + tag), owner[at], np.diff(first, append=len(order))


def _fullest(owners: np.ndarray, held: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """Which segments to index: per set those with at least as many shingles as
    still leaves more than ``differ`` of them. Of two similar sets, the one with
    the higher bar shares such a segment with the other, which indexes it too."""
    bar, least = np.ones(len(differ), np.int64), 2
    while (enough := np.bincount(owners[held >= least], minlength=len(differ)) > differ).any():
        bar[enough] = least
        least += 1
    return held >= bar[owners]


def index_keys(shingles: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of every set, the set that each belongs to, and its place there.

    A place of ``RIM`` or more is the key's rim: two such sets need not be
    compared there. The rest of it is the set's number of rare shingles where
    partners with the same rare shingle meet by another key as well, else 0.

    A set is indexed in its own band and, where a partner may be larger than
    that band allows, in the next one as a guest; guests of a band have met in
    their own. Within a band, sets that differ in at most ``H`` shingles (here
    the most that a set may differ from any partner in the band) meet as
    follows. If either fills more than ``H``
    segments with rare shingles, in one of these. Otherwise, if they have more
    than ``H`` rare shingles together, in a single one of them. Otherwise one
    has at most ``H / 2``, and they meet in a segment of all their shingles.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rare = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles if len(common) else np.ones(len(shingles), bool)
    n_rare = np.bincount(owner[rare], minlength=len(sizes))
    own = np.searchsorted(TOPS, sizes)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(keys: np.ndarray, owners: np.ndarray, place: np.ndarray | None = None) -> None:
        found.append((keys, owners, np.zeros(len(keys), np.int64) if place is None else place[owners]))

    largest = sizes * 100 // SIMILARITY  # partner
    for band, wanted in ((own, sizes > 3), (own + 1, largest > TOPS[own])):
        wide, segments, guest = wanted & (band >= 2), SEGMENTS[band], RIM * (band > own)
        differ = (sizes + np.minimum(largest, TOPS[band])) * (100 - SIMILARITY) // (100 + SIMILARITY)
        filled = lambda owners: np.bincount(owners, minlength=len(sizes))
        use = wide[owner] & rare
        keys, owners, held = _segment_keys(shingles[use], owner[use], band, segments, 0)
        use = _fullest(owners, held, differ)
        add(keys[use], owners[use], guest)
        poor = wide & (filled(owners) <= differ)
        use = poor[owner] & rare
        add(_mix(shingles[use] + band[owner[use]].astype(np.uint64) * _B), owner[use], guest)
        poor &= n_rare <= differ
        place = RIM * (n_rare > differ // 2) + n_rare
        use = poor[owner]
        keys, owners, _ = _segment_keys(shingles[use], owner[use], band, segments, 1)
        add(keys, owners, place)
        # A set that fills too few segments even so is indexed by the empty ones too.
        for i in np.flatnonzero(poor & (filled(owners) <= differ)):
            own_shingles = shingles[owner == i]
            total = np.zeros(segments[i], np.uint64)
            np.add.at(total, ((own_shingles * _A) >> np.uint64(20)).astype(np.int64) % segments[i], _mix(own_shingles))
            tag = np.uint64(band[i] * 4 + 2) * _C + np.arange(segments[i], dtype=np.uint64) * _B
            add(_mix(total + tag), np.full(segments[i], i), place)
        # Tiny sets differ in one shingle at most: the whole set and its deletions.
        use = (wanted & (band == 1))[owner]
        if use.any():
            each, owners = _mix(shingles[use]), owner[use]
            total = np.zeros(len(sizes), np.uint64)
            np.add.at(total, owners, each)
            whole = np.unique(owners)
            add(_mix(total[whole] + _C), whole)
            add(_mix(total[owners] - each + _C), owners)
    return tuple(map(np.concatenate, zip(*found)))


def _outline(docs: DataFrame) -> DataFrame:
    """Per document its set size and a fingerprint of its set, and beside
    them how often shingles occur that repeat within a block of documents."""
    schema = "doc_id bigint, n_shingles bigint, print bigint, shingle bigint, copies bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0

        def repeated() -> pa.RecordBatch:
            value, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            value, count = value[count > 1], count[count > 1]
            none = pa.nulls(len(value), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, pa.array(value.view(np.int64)), pa.array(count.astype(np.int64))], names)

        names = ["doc_id", "n_shingles", "print", "shingle", "copies"]
        for batch in batches:
            for part in slices(batch, 1):
                shingles, sizes = shingle_sets(part.column(1).to_pylist())
                total = np.zeros(len(sizes), np.uint64)
                filled = np.flatnonzero(sizes)
                if len(filled):
                    total[filled] = np.add.reduceat(_mix(shingles ^ _A), (np.cumsum(sizes) - sizes)[filled])
                none = pa.nulls(len(sizes), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), pa.array(_mix(total).view(np.int64)), none, none], names)
                held.append(shingles)
                n_held += len(shingles)
                if n_held > 4_000_000:
                    yield repeated()
                    held, n_held = [], 0
        yield repeated()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _candidates(keys: DataFrame) -> DataFrame:
    """Pairs ``(a, b, wide, place)`` that share a key, from rows sorted by key.

    A bucket of up to ``ALL_PAIRS_UP_TO`` members gives all its pairs; a wider
    one pairs each member with its first (``wide``), unless all are at the rim;
    ``place`` is then that of ``b``. Buckets stream through the task, and pairs
    that many keys repeat leave it once per block.
    """

    names = ["a", "b", "wide", "place"]

    def pairs(rows: pd.DataFrame, star: tuple[int, bool] | None) -> Iterator[pd.DataFrame]:
        key, doc, place = (rows[c].to_numpy() for c in ("key", "doc_id", "place"))
        rim = place >= RIM
        start = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        size = np.diff(start, append=len(key))
        n, first, idle = np.repeat(size, size), np.repeat(doc[start], size), np.repeat(rim[start], size)
        wide = n > ALL_PAIRS_UP_TO
        if star is not None:  # the first bucket began in an earlier batch
            wide[: size[0]], first[: size[0]], idle[: size[0]] = True, *star
        at = np.flatnonzero(wide & ~idle & (doc != first))
        yield pd.DataFrame({"a": first[at], "b": doc[at], "wide": True, "place": place[at]})
        some = np.flatnonzero(~wide & ~idle & (n > 1))
        key, doc, rim = key[some], doc[some], rim[some]
        for k in range(1, ALL_PAIRS_UP_TO):
            same = np.flatnonzero((key[k:] == key[:-k]) & (doc[k:] != doc[:-k]) & ~rim[:-k])
            yield pd.DataFrame({"a": doc[same], "b": doc[same + k], "wide": False, "place": 0})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pd.DataFrame] = []
        rows, open_key, star = None, None, None

        def add(rows: pd.DataFrame) -> None:
            nonlocal held
            if len(rows):
                held += [found for found in pairs(rows, star) if len(found)]
                if sum(map(len, held)) > 1_000_000:
                    held = [pd.concat(held).drop_duplicates()]

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.to_pandas() if rows is None else pd.concat([rows, batch.to_pandas()])
            key = rows["key"].to_numpy()
            if key[0] != open_key:
                star = None
            last = int(np.searchsorted(key, key[-1]))
            if last:
                add(rows[:last])
                rows, star = rows[last:], None
            if len(rows) > ALL_PAIRS_UP_TO:  # wide already: its first member stands for what came so far
                open_key, star = rows["key"].iloc[0], star or (rows["doc_id"].iloc[0], rows["place"].iloc[0] >= RIM)
                add(rows)
                rows = rows[:0]
            if sum(map(len, held)) > 500_000:
                yield pa.RecordBatch.from_pandas(pd.concat(held).drop_duplicates()[names], preserve_index=False)
                held = []
        if rows is not None:
            add(rows)
        if held:
            yield pa.RecordBatch.from_pandas(pd.concat(held).drop_duplicates()[names], preserve_index=False)

    return keys.mapInArrow(run, "a bigint, b bigint, wide boolean, place bigint")


def _marks(shingles: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Per set a bitmap with one bit for each shingle's hash, as wide as the
    power of two from the set's size on, 64 at least."""
    marks, at = [], 0
    for n in sizes.tolist():
        bits = np.zeros(max(64, 1 << (n - 1).bit_length()), bool)
        bits[(shingles[at : at + n] % np.uint64(len(bits))).astype(np.int64)] = True
        marks.append(np.packbits(bits).view(np.int64))
        at += n
    return marks


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(a, b, linked, distance)``, compared exactly.

    Two bitmaps differ in no more bits than their sets differ in shingles, so
    most pairs are ruled out without their sets; ``distance`` is then the
    least it can be.
    """
    def side(x: str, *columns: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(x), *[F.col(c).alias(c + x) for c in columns])

    def folded(own: str, other: str) -> F.Column:
        """The bitmap at the other's width, if that is half its own."""
        half = F.floor(F.size(own) / 2).cast("int")
        halves = F.zip_with(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half), lambda x, y: x.bitwiseOR(y))
        return F.when(F.size(own) > F.size(other), halves).otherwise(F.col(own))

    differing = F.zip_with(folded("marksa", "marksb"), folded("marksb", "marksa"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    smaller, larger = F.least("na", "nb"), F.greatest("na", "nb")
    # Sets of too different sizes differ in their surplus at least.
    apart = F.when(smaller * 100 < larger * SIMILARITY, larger - smaller).otherwise(F.aggregate(differing, F.lit(0), lambda n, x: n + x).cast("bigint"))
    rough = cut(
        pairs.join(side("a", "marks", "n"), "a").join(side("b", "marks", "n"), "b")
        .select("a", "b", (apart * (100 + SIMILARITY) <= (F.col("na") + F.col("nb")) * (100 - SIMILARITY)).alias("near"), (2 * apart / (F.col("na") + F.col("nb") + apart)).alias("distance"))
    )
    both = F.size(F.array_intersect("shinglesa", "shinglesb"))
    exact = (
        rough.filter("near").join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
        .select("a", "b", both.alias("both"), (F.size("shinglesa") + F.size("shinglesb") - both).alias("either"))
        .select("a", "b", (F.col("both") * 100 >= F.col("either") * SIMILARITY).alias("linked"), (1 - F.col("both") / F.col("either")).alias("distance"))
    )
    return exact.unionByName(rough.filter("not near").select("a", "b", F.lit(False).alias("linked"), "distance"))


def similar_components(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Documents link when their 5-word shingle sets have a Jaccard similarity of
    0.8 or more; ``component_id`` is the smallest id reachable by links. Null,
    empty and blank texts have no shingles and link with nothing; identical
    sets always link. Other columns are not read. Sets are compared by 64-bit
    hashes of their shingles.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    outline = cut(_outline(docs))
    sizes = outline.filter("shingle is null")
    common = (
        outline.filter("shingle is not null").groupBy("shingle").agg(F.sum("copies").alias("n"))
        .filter(F.col("n") >= COMMON_LEAST).orderBy(F.desc("n"), "shingle").limit(COMMON_MOST).select("shingle").toPandas()
    )
    shared = spark.sparkContext.broadcast(np.sort(common["shingle"].to_numpy(np.int64).view(np.uint64)))

    def index(ids: list, texts: list) -> dict:
        keys, owners, place = index_keys(*shingle_sets(texts), shared.value)
        return {"key": keys.view(np.int64), "place": place, "doc_id": np.asarray(ids, np.int64)[owners]}

    # Identical sets count once from here on, as the smallest of their ids.
    first = sizes.filter("n_shingles > 0").groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"))
    named = cut(sizes.select("doc_id", "n_shingles", "print").join(first, ["print", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")))
    copies = named.filter("doc_id != first").select("doc_id").distinct().join(named.filter("doc_id = first"), "doc_id", "left_anti")
    docs = docs.filter("doc_id is not null").join(small(cut(copies)), "doc_id", "left_anti")

    keys = map_texts(docs, index, "key bigint, place bigint, doc_id bigint")
    found = _candidates(keys.repartition("key").sortWithinPartitions("key", "place", "doc_id"))
    least = lambda part: F.min(F.when(F.col("wide"), part))
    pairs = cut(
        found.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(
            F.max(F.col("wide") & (F.col("a") < F.col("b"))).alias("of_a"), F.max(F.col("wide") & (F.col("a") > F.col("b"))).alias("of_b"),
            least(F.col("place") >= RIM).alias("rim"), least(F.col("place") % RIM).alias("rare"),
        )
    )
    members = small(cut(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))

    def collect_sets(ids: list, texts: list) -> dict:
        shingles, n = shingle_sets(texts)
        return {"doc_id": ids, "n": n, "marks": _marks(shingles, n), "shingles": np.split(shingles.view(np.int64), np.cumsum(n)[:-1])}

    sets = cut(map_texts(docs.join(members, "doc_id", "left_semi"), collect_sets, "doc_id bigint, n bigint, marks array<bigint>, shingles array<bigint>"))
    known = cut(_distances(pairs.select("a", "b"), sets))
    links = known.filter("linked").select("a", "b")

    # Members of wide buckets, by the pivot that all of them were paired with.
    star = pairs.filter("of_a").selectExpr("a as star", "b as doc_id", "rim", "rare").unionByName(pairs.filter("of_b").selectExpr("b as star", "a as doc_id", "rim", "rare"))
    star = cut(star.join(sets.select("doc_id", "n"), "doc_id"))
    label = components(links)
    if not star.isEmpty():
        links, label = _finish_stars(star, known, links, label, sets)
    return (
        named.join(label.select(F.col("id").alias("first"), "component"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )


def _finish_stars(star: DataFrame, known: DataFrame, links: DataFrame, label: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare members of wide buckets that are still in different components."""
    to_pivot = known.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance")
    star = cut(
        star.withColumns({"a": F.least("star", "doc_id"), "b": F.greatest("star", "doc_id")})
        .join(to_pivot, ["a", "b"]).select("star", "doc_id", "rim", "rare", "n", "distance")
    )

    def apart(label: DataFrame) -> DataFrame:
        """Members outside their star's main component, with that component."""
        placed = star.join(label.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        main = placed.groupBy("star", "component").agg(F.count("*").alias("n")).groupBy("star").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
        return placed.join(main, "star").withColumn("out", F.col("component") != F.col("main"))

    # Distances up to the limit are exact, larger ones may be least values.
    limit = 1 - SIMILARITY / 100 + 1e-9
    # Two sets without a common rare shingle differ in all of their rare ones and
    # in the surplus of the others; those with one meet where ``rare`` is 0.
    differ = F.col("rare") + F.col("rarex") + F.abs(F.col("n") - F.col("rare") - F.col("nx") + F.col("rarex"))
    possible = differ * (100 + SIMILARITY) <= (F.col("n") + F.col("nx")) * (100 - SIMILARITY)
    for last in (False, True):
        placed = cut(apart(label))
        left = placed.filter("out")
        if not last:  # a few more pivots join most of what belongs together
            left = left.withColumn("r", F.row_number().over(Window.partitionBy("star").orderBy(F.xxhash64("doc_id"), "doc_id"))).filter(F.col("r") <= PIVOTS)
        left = left.select("star", F.col("doc_id").alias("x"), F.col("component").alias("cx"), F.col("distance").alias("dx"), F.col("rim").alias("rx"), F.col("rare").alias("rarex"), F.col("n").alias("nx"))
        pairs = (
            placed.join(left, "star")
            .filter((F.col("component") != F.col("cx")) & possible & ~(F.col("rim") & F.col("rx")) & ((F.greatest("distance", "dx") - F.least("distance", "dx") <= limit) | (F.least("distance", "dx") > limit)))
            .select(F.least("doc_id", "x").alias("a"), F.greatest("doc_id", "x").alias("b")).distinct()
            .join(known.select("a", "b"), ["a", "b"], "left_anti")
        )
        fresh = cut(_distances(pairs, sets))
        known = known.unionByName(fresh)
        links = links.unionByName(fresh.filter("linked").select("a", "b"))
        label = components(links)
    return links, label


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document (smallest id) of each component."""
    gone = small(cut(similar_components(docs).filter("component_id != doc_id").select("doc_id").distinct()))
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return similar_components(read_table(spark, base_dir, "documents"))
