"""Prefix trie of conversations: which openings are shared, and by how many.

A node stands for one sequence of turns and for all conversations that begin
with it. The trie is found from its deepest nodes up. At each depth, the nodes
left from the depth below meet the conversations that end here; rows for the
same sequence merge, which completes the node. Then every node loses its last
turn, and its sums go up with it. Each depth is written before the next is
built, so a lost executor costs one depth at most.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamlens.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
# Conversations that end together are listed in blocks of so many ids.
BLOCK = 4096
# The longest conversations, up to so many turns in all, are peeled inside tasks.
LONG_TURNS = 50_000

_PATH = "array<struct<a:bigint,b:bigint,words:bigint>>"
_ENDED = f"depth bigint, a bigint, b bigint, conv_id bigint, path {_PATH}, n_convs bigint, ends_sha256 string"
_NODE = f"a bigint, b bigint, up_a bigint, up_b bigint, conv_id bigint, path {_PATH}, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
COLUMNS = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"


def _paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, path)``: for each turn, two hashes of all turns up to it, and its words.

    Texts are hashed before a conversation's turns are gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    turn = F.struct(
        place.alias("place"), F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role").alias("b"),
        F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
    )

    def longer(path, turn):
        last = F.get(path, F.size(path) - 1)
        step = F.struct(F.xxhash64(last["a"], turn["a"]).alias("a"), F.xxhash64(last["b"], turn["b"]).alias("b"), turn["words"].alias("words"))
        return F.array_append(path, step)

    rows = turns.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text")).select("conv_id", turn.alias("turn"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.aggregate("turns", F.array().cast(_PATH), longer).alias("path")
    )


def _key(path, depth, names=("a", "b")) -> list:
    """The hashes that name a path's node; the root has none."""
    last = F.get(path, depth - 1)
    return [F.coalesce(last[c], F.lit(0)).alias(name) for c, name in zip("ab", names)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its blocks of ids, which come in order: the first
    block's conversation and path, the total and a checksum of all ids."""
    node = held = None
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        keys = zip(*(columns[c].to_pylist() for c in ("depth", "a", "b")))
        done = []
        for i, (key, n, ids) in enumerate(zip(keys, columns["n_convs"].to_pylist(), columns["ids"].to_pylist())):
            if key == node:
                held[1] += n
                held[2].update(b"," + ids.encode())
            else:
                done += [held] if held else []
                node, held = key, [batch.slice(i, 1), n, hashlib.sha256(ids.encode())]
        if done:
            yield _ended_rows(done)
    if held:
        yield _ended_rows([held])


def _ended_rows(done: list) -> pa.RecordBatch:
    rows = pa.Table.from_batches([first for first, _, _ in done]).combine_chunks().to_batches()[0]
    columns = [rows.column(c) for c in ("depth", "a", "b", "conv_id", "path")]
    columns += [pa.array([n for _, n, _ in done], pa.int64()), pa.array([h.hexdigest() for _, _, h in done])]
    return pa.RecordBatch.from_arrays(columns, ["depth", "a", "b", "conv_id", "path", "n_convs", "ends_sha256"])


def _ended(paths: DataFrame) -> DataFrame:
    """One row for each distinct whole conversation."""
    depth = F.size("path").cast("bigint")
    blocks = (
        paths.select("conv_id", "path", depth.alias("depth"), *_key(F.col("path"), F.size("path")), F.floor(F.col("conv_id") / BLOCK).alias("block"))
        .groupBy("depth", "a", "b", "block")
        .agg(
            F.min("conv_id").alias("conv_id"), F.min_by("path", "conv_id").alias("path"), F.count("*").alias("n_convs"),
            F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        )
    )
    in_order = blocks.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "block")
    return in_order.mapInArrow(_digests, _ENDED)


def _subtrees(top: int) -> Callable:
    """Peel all nodes deeper than ``top``. A task has all conversations below its nodes.

    Nodes right below ``top`` keep their path, for the next depth.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        rows = pa.Table.from_batches(rows)
        path = rows.column("path").combine_chunks()
        a, b, words = (np.asarray(f) for f in path.flatten().flatten())
        begins = np.cumsum(np.asarray(path.value_lengths())) - np.asarray(path.value_lengths())
        ended = defaultdict(list)
        for i, (depth, *ends) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("depth", "conv_id", "n_convs", "ends_sha256")))):
            ended[depth].append((ends[0], i, ends[1], 0, 0, 0, ends[2]))
        out, peeled = [], []
        for depth in range(max(ended), top, -1):
            nodes = {}
            for row in ended[depth] + peeled:
                last = begins[row[1]] + depth - 1
                key = (int(a[last]), int(b[last]))
                if old := nodes.get(key):
                    row = (*min(old[:2], row[:2]), *(x + y for x, y in zip(old[2:6], row[2:6])), old[6] or row[6])
                nodes[key] = row
            peeled = []
            for key, (conv_id, i, n, children, leaves, saved, ends) in nodes.items():
                last = begins[i] + depth - 1
                leaves, saved = max(leaves, 1), saved + (n - 1) * int(words[last])
                up = (int(a[last - 1]), int(b[last - 1])) if depth > 1 else (0, 0)
                own = path[i].as_py()[:depth] if depth == top + 1 else None
                out.append((*key, *up, conv_id, own, n, children, leaves, saved, ends or hashlib.sha256().hexdigest(), depth))
                peeled.append((conv_id, i, n, 1, leaves, saved, None))
        names = [c.split()[0] for c in _NODE.split(", ")] + ["depth"]
        kinds = {"path": path.type, "ends_sha256": pa.string()}
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds.get(name, pa.int64())) for name, c in zip(names, zip(*out))], names)

    return run


def _shallow_end(ended: DataFrame) -> int | None:
    """The depth down to which each depth gets a job of its own."""
    left, depths = LONG_TURNS, ended.groupBy("depth").count().orderBy(F.desc("depth")).collect()
    for depth, n in depths:
        left -= depth * n
        if left < 0:
            return depth
    return 0 if depths else None


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns (conv_id, turn, role, text)``.

    A node is named by its ``depth`` and its smallest member ``conv_id``. It has
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children below it, or itself), ``saved_tokens`` (words that
    needn't be stored or computed again because members share them, below it
    too) and ``ends_sha256``, a checksum of the ids of conversations that end here.

    Turns are ordered by ``turn`` (null first), then role and text; repeated rows
    are repeated turns. Null roles and texts count as empty. Rows without a
    ``conv_id`` are left out. Ids in ``conversations`` count even without turns.
    Without any conversation there is no node, not even the root. A conversation's turns,
    as hashes, must fit a row.
    """
    spark = turns.sparkSession
    folder = scratch_dir(spark, "conversation-trie")
    paths = _paths(turns)
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select("conv_id").distinct()
        paths = paths.join(ids, "conv_id", "full").select("conv_id", F.coalesce("path", F.array().cast(_PATH)).alias("path"))
    _ended(paths).write.parquet(f"{folder}/ended")
    ended = spark.read.schema(_ENDED).parquet(f"{folder}/ended")
    top = _shallow_end(ended)
    if top is None:
        return spark.createDataFrame([], COLUMNS)

    deep = ended.filter(F.col("depth") > top)
    deep = deep.repartition(F.get("path", F.lit(top))["a"]).mapInArrow(_subtrees(top), _NODE + ", depth bigint")
    deep.write.parquet(f"{folder}/deep")
    deep = spark.read.schema(_NODE + ", depth bigint").parquet(f"{folder}/deep")
    below = deep.filter(F.col("depth") == top + 1)
    for depth in range(top, -1, -1):
        ends_here = ended.filter(F.col("depth") == depth).select(
            "a", "b", "conv_id", "path", "n_convs", *[F.lit(0).cast("bigint").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")], "ends_sha256"
        )
        peeled = below.withColumn("path", F.slice("path", 1, depth)).select(
            *_key(F.col("path"), F.lit(depth)), "conv_id", "path", "n_convs", F.lit(1).cast("bigint").alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256")
        )
        sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        nodes = ends_here.unionByName(peeled).groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.min_by("path", "conv_id").alias("path"), *sums, F.max("ends_sha256").alias("ends_sha256"))
        words = F.coalesce(F.get("path", F.lit(depth - 1))["words"], F.lit(0))
        nodes.select(
            "a", "b", *_key(F.col("path"), F.lit(depth - 1), ("up_a", "up_b")), "conv_id", "path", "n_convs", "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * words).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        ).write.parquet(f"{folder}/nodes/depth={depth}")
        below = spark.read.schema(_NODE).parquet(f"{folder}/nodes/depth={depth}")

    own = spark.read.schema(_NODE + ", depth bigint").parquet(f"{folder}/nodes").unionByName(deep).drop("path")
    root = below.select(F.col("conv_id").alias("parent_conv_id"))
    parents = own.filter("n_children > 0 and depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    result = (
        own.filter("depth > 1").join(parents, ["depth", "up_a", "up_b"])
        # One row: the root's.
        .unionByName(own.filter("depth = 1").join(F.broadcast(root)))
        .unionByName(own.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    )
    return result.select(*[c.split()[0] for c in COLUMNS.split(", ")])
