"""Near-duplicate documents: MinHash bands find pairs, odd sketches rank them, full sets decide.

A document is the set of its word shingles.  Two documents are linked when their sets
share at least ``min_percent`` of their union; a component is everything that links reach.

1. Texts with equal sets form one class, so exact copies cost one row each.
2. 160 MinHash minima per text give 32 band keys.  Classes that share a key with another get an odd
   sketch: the hash range is cut into 4096 bins, and the smallest hash of each bin flips one bit of a
   bitmap.  The bits in which two sketches differ tell how many of these samples differ, most
   precisely where the sets are nearly equal.
3. Inside each bucket of equal band keys, numpy compares sketches and names, for each class,
   its closest partner.  Nearly all members of a large group of near copies join one component
   this way.  A second round names every partner in another component, so no link between
   components stays untested.
4. Buckets too large for one piece can hold many texts that are alike but not enough, such as pages of
   one template.  There the second round compares only texts that share one of their rarest shingles, as
   any two linked sets must.
5. Named pairs are confirmed on the full shingle sets.

A pair is passed on if its sketches differ by up to five standard deviations more than at the
threshold.  A pair at exactly 80 % shares no band with a probability of 3 in a million.

Texts without words have an empty set and are linked with nothing; a null text counts as empty.
Rows with equal ids are separate documents.  A null id is never the smallest of a component
unless all its ids are null.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import mix, window_hashes, word_hashes
from tillroll.operators.components import connected_components
from tillroll.session import stored

BANDS, BAND_ROWS = 32, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 2048
BINS_LOG2 = 12
BLOCK_ROWS = 2048  # members of a bucket that are compared in one piece

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts are one shingle."""
    words, firsts = word_hashes(texts)
    for a, b in zip(firsts[:-1], firsts[1:]):
        yield np.unique(window_hashes(words[a:b], min(size, b - a))) if b > a else words[:0]


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _class_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _minima(shingles: np.ndarray) -> np.ndarray:
    out = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(out, np.multiply.outer(_FACTORS, shingles[at : at + 2048]).min(axis=1), out=out)
    return out


def odd_sketch(shingles: np.ndarray) -> bytes:
    """Parity bitmap of the smallest hash in each bin; the hashes are sorted, so it comes first there."""
    bins = shingles >> np.uint64(64 - BINS_LOG2)
    samples = shingles[np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))]
    flips = np.bincount((mix(samples) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def most_differing_bits(left: np.ndarray, right: np.ndarray, min_percent: int) -> np.ndarray:
    """Bits in which the sketches of linked sets of these sizes differ at most, chance allowed for."""
    least, bins = min_percent / 100, 1 << BINS_LOG2
    filled = lambda n: bins * -np.expm1(n * math.log1p(-1 / bins))
    union = (left + right) / (1 + least)
    used = filled(union)
    load = (filled(left) + filled(right) - 2 * least * used) / SKETCH_BITS
    # two independent chances: which hashes the bins sample, and which bits the sampled hashes flip
    sampling = 4 * least * (1 - least) * used * (1 - used / np.maximum(union, 1)) * np.exp(-4 * load)
    flipping = SKETCH_BITS * (-np.expm1(-4 * load) / 4 - load * np.exp(-4 * load))
    return 1 + SKETCH_BITS / 2 * -np.expm1(-2 * load) + 5 * np.sqrt(sampling + flipping)


def _bands(sets: list[np.ndarray]) -> pa.Array:
    """The band keys of each set."""
    minima = np.array([_minima(s) for s in sets], dtype=np.uint64).reshape(len(sets), SAMPLES)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], len(sets), axis=0)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, k::BAND_ROWS])
    return pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))


def _signatures(size: int):
    def run(batches):
        for whole in batches:
            for batch in _slices(whole):
                sets = list(shingle_sets(batch.column(1), size))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_class_id(s) for s in sets], pa.binary()),
                        _bands(sets),
                    ],
                    names=["id", "n_shingles", "class", "bands"],
                )

    return run


def _full_sets(size: int):
    def run(batches):
        for whole in batches:
            for batch in _slices(whole):
                sets = [s for s in shingle_sets(batch.column(0), size) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([_class_id(s) for s in sets], pa.binary()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                        pa.array([odd_sketch(s) for s in sets], pa.binary()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        _bands(sets),
                    ],
                    names=["class", "shingles", "sketch", "size", "bands"],
                )

    return run


def _groups(batches) -> Iterator[pa.Table]:
    """Runs of equal (bucket, block) from sorted batches, also where a run spans batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        if held and (held[-1].column(0)[-1], held[-1].column(1)[-1]) != (batch.column(0)[0], batch.column(1)[0]):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _partners(closest_only: bool, min_percent: int, by_band: bool = True):
    """Pairs each member with its closest partner of another label, or with all such partners in reach.

    ``by_band`` says that buckets are band keys.
    """

    def run(batches):
        left, right = [], []
        schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])
        for group in _groups(batches):
            labels = np.unique(np.array(group.column(3).to_pylist(), dtype=object), return_inverse=True)[1]
            if labels.max() == 0:
                continue
            classes = group.column(2).to_pylist()
            sketches = np.frombuffer(b"".join(group.column(4).to_pylist()), dtype=np.uint64).reshape(len(classes), -1)
            sizes = group.column(5).to_numpy().astype(float)
            bands = np.array(group.column(6).combine_chunks().flatten()).reshape(len(classes), BANDS)
            bucket = group.column(0)[0].as_py()
            step = max(1, (1 << 17) // len(classes))
            for at in range(0, len(classes), step):
                some = slice(at, at + step)
                differ = np.zeros((len(labels[some]), len(classes)), dtype=np.int64)
                for word in range(sketches.shape[1]):
                    differ += np.bitwise_count(sketches[some, word, None] ^ sketches[None, :, word])
                over = differ - most_differing_bits(sizes[some, None], sizes[None, :], min_percent)
                over[labels[some, None] == labels[None, :]] = SKETCH_BITS
                if closest_only:
                    cols = over.argmin(axis=1)
                    rows = np.flatnonzero(over[np.arange(len(cols)), cols] <= 0)
                    cols = cols[rows]
                else:
                    rows, cols = np.nonzero(over <= 0)
                    rows, cols = rows[rows + at < cols], cols[rows + at < cols]  # each pair once
                    if by_band:  # a pair that shares several buckets is named in the first of them only
                        first = (bands[rows + at] == bands[cols]).argmax(axis=1)
                        here = bands[cols, first] == bucket
                        rows, cols = rows[here], cols[here]
                pairs = {(min(classes[i + at], classes[j]), max(classes[i + at], classes[j])) for i, j in zip(rows, cols)}
                left += [a for a, _ in pairs]
                right += [b for _, b in pairs]
                if len(left) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], schema=schema)
                    left, right = [], []
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], schema=schema)

    return run


def _linked(min_percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                shared = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * shared >= min_percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _buckets(members: DataFrame) -> DataFrame:
    """Buckets with members of several components: their number of blocks, and their largest component."""
    shares = members.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    return stored(
        shares.groupBy("bucket")
        .agg(
            F.ceil(F.sum("n") / BLOCK_ROWS).cast("long").alias("blocks"),
            F.max(F.struct("n", "label"))["label"].alias("main"),
            F.count("*").alias("labels"),
        )
        .where("labels > 1")
    )


def _placed(members: DataFrame, buckets: DataFrame, across: bool) -> DataFrame:
    """Members with the block of their bucket in which they are compared.

    Only buckets of more than ``BLOCK_ROWS`` members have several blocks, and each bucket deals its members
    differently.  With ``across``, members outside the bucket's largest component are sent to each of them,
    so that they meet everyone.
    """
    own = F.array(F.pmod(F.xxhash64("class", "bucket"), F.col("blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    block = F.when(F.col("label") != F.col("main"), every).otherwise(own) if across else own
    spread = members.join(buckets, "bucket").select("bucket", F.explode(block).alias("block"), "class", "label", "sketch", "size", "bands")
    return spread.repartition("bucket", "block").sortWithinPartitions("bucket", "block")


def _single_shingles(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, packed in zip(batch.column(0), batch.column(1)):
            shingles = np.frombuffer(packed.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(name, len(shingles)), pa.array(shingles), pa.repeat(pa.scalar(len(shingles), pa.int64()), len(shingles))],
                names=["class", "shingle", "size"],
            )


def _rarest_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """``(class, bucket)`` for the rarest shingles of each set: linked sets have one of them in common.

    In any order of all shingles, two sets that share enough also share one among the first few of each:
    so many that the rest alone would be too small an overlap.
    """
    single = stored(sets.select("class", "shingles").mapInArrow(_single_shingles, "class binary, shingle long, size long"))
    counts = stored(single.groupBy("shingle").agg(F.count("*").alias("n")))
    rarest = Window.partitionBy("class").orderBy("n", "shingle")
    needed = F.ceil(F.col("size") * min_percent / 100)
    return (
        single.join(counts, "shingle")
        .withColumn("place", F.row_number().over(rarest))
        .where((F.col("place") <= F.col("size") - needed + 1) & (F.col("n") > 1))
        .select("class", F.col("shingle").alias("bucket"))
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for each row of ``docs``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = stored(
        texts.mapInArrow(
            _signatures(shingle_words), f"id {kind}, n_shingles long, class binary, bands array<long>"
        )
    )
    full = signed.where("n_shingles > 0")
    # one row for each class: exact copies send their band keys once
    with_bands = stored(full.groupBy("class").agg(F.min("id").alias("first_id"), F.any_value("bands").alias("bands")))
    classes = with_bands.select("class", "first_id")

    keys = with_bands.select("class", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    in_buckets = stored(keys.join(shared.select("bucket"), "bucket").distinct())
    wanted = classes.join(in_buckets.select("class").distinct(), "class", "left_semi").select("first_id").distinct()
    # a merge join at every size: the wanted ids grow with the documents
    sets = stored(
        texts.join(wanted.hint("merge"), F.col("id").eqNullSafe(F.col("first_id")), "left_semi")
        .select("text")
        .mapInArrow(_full_sets(shingle_words), "class binary, shingles binary, sketch binary, size long, bands array<long>")
    )
    sketches = sets.select("class", "sketch", "size", "bands").dropDuplicates(["class"])
    labels = sketches.select("class", F.col("class").alias("label"))
    links = None
    for last in (False, True):
        members = in_buckets.join(sketches, "class").join(labels, "class")
        buckets = _buckets(members)
        if not last:
            pairs = _placed(members, buckets, across=False).mapInArrow(_partners(True, min_percent), "a binary, b binary")
        else:
            small, large = buckets.where("blocks = 1"), buckets.where("blocks > 1")
            pairs = _placed(members, small, across=True).mapInArrow(_partners(False, min_percent), "a binary, b binary")
            if not large.isEmpty():
                crowd = stored(in_buckets.join(large, "bucket").select("class").distinct())
                crowd_sets = sets.join(crowd, "class", "left_semi").dropDuplicates(["class"])
                rare = stored(_rarest_shingles(crowd_sets, min_percent))
                members = rare.join(sketches, "class").join(labels, "class")
                pairs = pairs.union(
                    _placed(members, _buckets(members), across=True).mapInArrow(
                        _partners(False, min_percent, by_band=False), "a binary, b binary"
                    )
                )
        found = (
            pairs.distinct()
            .join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b")
            .mapInArrow(_linked(min_percent), "a binary, b binary")
        )
        links = stored(found if links is None else links.union(found))
        reached = connected_components(links, "a", "b").withColumnRenamed("node", "class")
        labels = stored(
            sketches.select("class").join(reached, "class", "left").select("class", F.coalesce("label", "class").alias("label"))
        )

    named = classes.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))
    lowest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = named.join(lowest, "label").select("class", "component_id")
    return (
        signed.select("id", "n_shingles", "class")
        .join(components, "class", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, columns unchanged.

    Rows are numbered to tell them apart.  The numbered rows are stored first: two readings of
    ``docs`` could number them differently.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    placed = stored(docs.select(row, F.monotonically_increasing_id().alias("place")))
    texts = placed.select("place", F.col("row")[text_col].alias("text"))
    dropped = near_duplicates(texts, "place").where(~F.col("kept")).select("place")
    return placed.join(stored(dropped), "place", "left_anti").select("row.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the smallest id among its near duplicates, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)
