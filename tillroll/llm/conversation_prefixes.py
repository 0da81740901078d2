"""The tree of shared beginnings of conversations: what a prefix cache could save.

A node is a distinct sequence of turns (role and text) with which at least one conversation begins.
The root is the empty sequence.  Most conversations soon leave what they share with others, and from
there on every prefix is theirs alone.  A count-min sketch of all prefix digests finds these places:
it never counts too little, so a prefix with an estimate of one is certain to occur once, and so are
all longer prefixes of the conversation.  Their nodes are written where they are found.  Only prefixes
that others may share are shuffled and grouped exactly.

Sums over subtrees need no walk through the tree.  Each node hands its values to one conversation
that passes through it and so through all nodes above it; sums along the conversations, grouped by
node, then hold each subtree once.

Turns are ordered by turn number, null first; turns with equal numbers are all kept, in an order that
depends on their contents alone.  A null role or text counts as empty, and turns without a conversation
id are left out.  Only 28 bytes of each turn reach the task that orders its conversation, not the text.
Tables without rows give no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import mix
from tillroll.session import stored

#: Rows of the sketch have eight cells for each turn, but two to this power at most (32 MB of broadcast
#: bits).  Beyond that more prefixes are grouped exactly; results stay the same.
MOST_BITS = 27
SHARED, BRANCHES_OFF, ALONE = 0, 1, 2

_PREFIXES = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "depth", "turns", "words", "a", "b", "parent_a", "parent_b", "state")]
)


def _digests(hashes: np.ndarray, depths: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A digest of each prefix from the hashes of its turns and their places."""
    placed = mix(hashes ^ mix(depths.astype(np.uint64)))
    running = np.append(np.uint64(0), np.bitwise_xor.accumulate(placed)) if len(placed) else np.zeros(1, np.uint64)
    return running[1:] ^ np.repeat(running[starts], lengths)


def _paths(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Per conversation: its start and number of turns; per turn: depth, words and both digests."""
    turns = batch.column(1)
    lengths = turns.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    flat = turns.flatten()
    depths = np.arange(len(flat)) - np.repeat(starts, lengths) + 1
    a, b = (_digests(flat.field(c).to_numpy().view(np.uint64), depths, starts, lengths) for c in ("a", "b"))
    return starts, lengths, depths, flat.field("words").to_numpy(), a, b


def _cells(digests: np.ndarray, bits: int) -> np.ndarray:
    return (digests >> np.uint64(64 - bits)).astype(np.int64)


def _slice_cells(bits: int) -> int:
    return 1 << min(bits, 16)


def _sketch(bits: int):
    """The sketch of a task's prefixes in slices; two stands for two or more."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << bits), dtype=np.uint8)
        for batch in batches:
            for row, digests in zip(counts, _paths(batch)[4:]):
                cells, times = np.unique(_cells(digests, bits), return_counts=True)
                row[cells] = np.minimum(row[cells] + np.minimum(times, 2), 2)
        slices = counts.reshape(-1, _slice_cells(bits))
        for at in np.flatnonzero(slices.any(axis=1)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([at], pa.int64()), pa.array([slices[at].tobytes()], pa.binary())], names=["slice", "counts"]
            )

    return run


def _merged(batches) -> Iterator[pa.RecordBatch]:
    """The cells of each slice that count two or more in all tasks together, as bits; slices come sorted."""

    def bits(at, total):
        packed = np.packbits(total >= 2).tobytes()
        return pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([packed], pa.binary())], names=["slice", "crowded"])

    at, total = None, None
    for batch in batches:
        for place, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(counts.as_py(), dtype=np.uint8)
            if place != at:
                if at is not None:
                    yield bits(at, total)
                at, total = place, np.zeros(len(counts), dtype=np.uint8)
            total = np.minimum(total + counts, 2)
    if at is not None:
        yield bits(at, total)


def _crowded_cells(paths: DataFrame, bits: int) -> np.ndarray:
    """For both rows of the sketch, one bit per cell: whether more than one prefix fell into it."""
    slices = (
        paths.mapInArrow(_sketch(bits), "slice long, counts binary")
        .repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(_merged, "slice long, crowded binary")
    )
    out = np.zeros(((2 << bits) // _slice_cells(bits), _slice_cells(bits) // 8), dtype=np.uint8)
    for row in slices.collect():
        out[row["slice"]] = np.frombuffer(row["crowded"], dtype=np.uint8)
    return out.reshape(2, -1)


def _prefixes(crowded, bits: int):
    """A row for each prefix, with whether others may share it, it branches off from those, or lies beyond."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, lengths, depths, words, a, b = _paths(batch)
            shared = np.ones(len(depths), dtype=bool)
            for row, digests in zip(crowded.value, (a, b)):
                cells = _cells(digests, bits)
                shared &= (row[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
            # the number of certain singles up to each turn, within its conversation
            singles = np.append(0, np.cumsum(~shared))
            before = singles[:-1] - np.repeat(singles[starts], lengths)
            state = np.where(before > 0, ALONE, np.where(shared, SHARED, BRANCHES_OFF))
            roots = np.zeros(len(starts), dtype=np.int64)
            inner = depths > 1
            parents = []
            for digests in (a, b):
                parent = np.zeros(len(digests), dtype=np.uint64)
                parent[inner] = digests[np.flatnonzero(inner) - 1]
                parents.append(parent.view(np.int64))
            ids = batch.column(0).to_numpy()
            turns = [np.repeat(ids, lengths), depths, np.repeat(lengths, lengths), words, a.view(np.int64), b.view(np.int64), *parents, state]
            tops = [ids, roots, lengths, *[roots] * 6]
            yield pa.RecordBatch.from_arrays([pa.array(np.append(x, y), pa.int64()) for x, y in zip(tops, turns)], schema=_PREFIXES)

    return run


def _list_digests(batches) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined id lists of each node, from sorted rows (a, b, part, ids)."""
    node, running = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
            if (a, b) == node:
                running.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((*node, running.hexdigest()))
            node, running = (a, b), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["a", "b", "ends"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, running.hexdigest())], names=["a", "b", "ends"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, most_bits: int = MOST_BITS) -> DataFrame:
    """A row for each node of the tree over rows (conv_id, turn, role, text); other columns are ignored.

    ``conversations`` may name more ids in ``conv_id``, such as those of conversations without turns.

    A node is named by its smallest conversation and its depth.  ``saved_tokens`` counts the words that
    its subtree would not read again if every shared turn was read once.  ``ends_sha256`` digests the
    ascending ids of the conversations that end at the node.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        empty = F.lit(None).cast(rows.schema["turn"].dataType)
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), empty))
    paths = stored(
        rows.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )

    n_turns = paths.agg(F.coalesce(F.sum(F.size("turns")), F.lit(0))).first()[0]
    bits = min(max((8 * n_turns).bit_length(), 3), most_bits)
    crowded = spark.sparkContext.broadcast(_crowded_cells(paths, bits))
    prefixes = stored(paths.mapInArrow(_prefixes(crowded, bits), ", ".join(f"{c} long" for c in _PREFIXES.names)))
    shared = prefixes.where(F.col("state") == SHARED)
    branches = prefixes.where(F.col("state") == BRANCHES_OFF)

    grouped = stored(
        shared.groupBy("a", "b").agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            *[F.max(c).alias(c) for c in ("depth", "words", "parent_a", "parent_b")],
        )
    )
    upward = [F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    children = grouped.where("depth > 0").select(*upward).union(branches.select(*upward)).groupBy("a", "b").count()
    nodes = stored(
        grouped.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("count", F.lit(0))).drop("count")
    )

    no_value = F.lit(0).cast("long")
    values = nodes.select(
        "conv_id",
        "depth",
        F.lit(None).cast("long"),
        F.lit(None).cast("long"),
        (F.col("n_children") == 0).cast("long"),
        (F.col("n_convs") - 1) * F.col("words"),
    ).union(branches.select("conv_id", F.col("depth") - 1, F.lit(None), F.lit(None), F.lit(1), no_value))
    from_here_on = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    subtrees = (
        shared.select("conv_id", "depth", "a", "b", no_value.alias("leaves"), no_value.alias("saved"))
        .union(values)
        .select("a", "b", *[F.sum(c).over(from_here_on).alias(c) for c in ("leaves", "saved")])
        .where(F.col("a").isNotNull())
        .groupBy("a", "b")
        .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    ends = (
        shared.where("depth = turns")
        .groupBy("a", "b", F.shiftright("conv_id", 10).alias("part"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition("a", "b")
        .sortWithinPartitions("a", "b", "part")
        .mapInArrow(_list_digests, "a long, b long, ends string")
    )

    names = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in ("a", "b", "conv_id")])
    above = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    inner = (
        nodes.join(subtrees, ["a", "b"])
        .join(ends, ["a", "b"], "left")
        .join(names, ["parent_a", "parent_b"])
        .select(
            "conv_id",
            "depth",
            above,
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
    outer = branches.join(names, ["parent_a", "parent_b"]).select("conv_id", "depth", "turns", "parent_conv_id")
    beyond = prefixes.where(F.col("state") == ALONE).select("conv_id", "depth", "turns", F.col("conv_id").alias("parent_conv_id"))
    own = F.when(F.col("depth") == F.col("turns"), F.col("conv_id").cast("string")).otherwise(F.lit(""))
    return inner.union(
        outer.union(beyond).select(
            "conv_id",
            "depth",
            "parent_conv_id",
            F.lit(1).cast("long"),
            (F.col("depth") < F.col("turns")).cast("long"),
            F.lit(1).cast("long"),
            no_value,
            F.sha2(own, 256),
        )
    )
