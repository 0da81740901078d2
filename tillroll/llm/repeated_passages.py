"""Passages that repeat across or within documents, found with suffix trees over words.

Every word position starts a suffix.  Two suffixes that agree in their first ``least_words`` words meet
in an internal node of the suffix tree at that depth or below, and such deep nodes are the repeats.
The tree of a whole corpus fits nowhere, so it is cut at its top:

1. Suffixes are counted by a short prefix.  Cells of short prefixes are packed into groups that fit
   into memory.  Where a cell alone is larger, a longer prefix decides between several groups.
2. The leaves of a subtree reach one task, with a digest of the path down to ``least_words`` words.
   Sorted by it, the leaves below one deep node lie side by side.  The earliest keeps its words; all
   others mark theirs.
3. A document's marks join into its maximal repeated spans, and these words are removed.

Leaves, marks and texts travel as compressed packets of many documents, not as rows.  A passage that very many documents share is decided mostly before the shuffle: of the equal suffixes in a
piece of text only the earliest is sent on.

Documents are ordered by id, null first, then by a hash of the text.  Rows equal in id and text count as one
document and get the same result.  Texts shorter than ``least_words``, empty or null lose nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.word_codes import word_codes, word_digests
from tillroll.llm.words import mix, pieces, text_bytes, window_hashes, word_spans

SHORT_PREFIX = 4
CELLS_LOG2 = 14
GROUP_SUFFIXES = 4_000_000  # a group takes about 100 MB in its task

_NO_ID = -(1 << 63)  # sorts first
_LEAVES = "part int, places binary, paths binary"
_PACKETS = "part int, places binary, texts binary"


def _suffixes(texts: pa.Array, least_words: int) -> tuple[np.ndarray, ...]:
    """Document, first word, cell of the short prefix and digest of the path of each suffix that is long enough."""
    numbers, distinct, firsts = word_codes(texts)
    words = word_digests(distinct)[numbers] if len(numbers) else np.zeros(0, np.uint64)
    paths = window_hashes(words, least_words)
    document = np.repeat(np.arange(len(texts)), np.diff(firsts))[: len(paths)]
    whole = np.flatnonzero(np.arange(len(paths)) + least_words <= firsts[1:][document])
    cells = window_hashes(words, min(SHORT_PREFIX, least_words))[whole] >> np.uint64(64 - CELLS_LOG2)
    return document[whole], whole - firsts[document[whole]], cells.astype(np.int64), paths[whole]


def _cell_counts(least_words: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELLS_LOG2, dtype=np.int64)
        for whole in batches:
            for batch in pieces(whole, 2):
                counts += np.bincount(_suffixes(batch.column(2), least_words)[2], minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])

    return run


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end."""
    return np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])), len(values)) if len(values) else np.zeros(1, int)


def _packed(ids: np.ndarray, ties: np.ndarray, document: np.ndarray, start: np.ndarray) -> bytes:
    """Word positions in documents, which come in runs."""
    at = _runs(document)
    own = document[at[:-1]]
    steps = np.diff(start, prepend=0).astype(np.int32)
    parts = (np.array([len(own)]), np.diff(ids[own], prepend=0), ties[own], np.diff(at).astype(np.uint32), steps)
    return zstandard.compress(b"".join(part.tobytes() for part in parts), 1)


def _unpacked(packet: bytes) -> tuple[np.ndarray, ...]:
    """The ids and ties of the documents, how many positions each has, and the positions."""
    data = zstandard.decompress(packet)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    counts = np.frombuffer(data, np.uint32, n, 8 + 16 * n)
    steps = np.frombuffer(data, np.int32, offset=8 + 20 * n)
    return np.cumsum(np.frombuffer(data, np.int64, n, 8)), np.frombuffer(data, np.int64, n, 8 + 8 * n), counts, np.cumsum(steps)


def _row(part: int, places: bytes, other: bytes | None, name: str) -> pa.RecordBatch:
    values = [pa.array([part], pa.int32()), pa.array([places], pa.binary()), pa.array([other], pa.binary())]
    return pa.RecordBatch.from_arrays(values, names=["part", "places", name])


def _leaves(first_group: np.ndarray, n_groups: np.ndarray, least_words: int):
    """The suffixes of each piece by group; those without paths are repeats already decided."""
    most = int((first_group + n_groups).max())

    def run(batches) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, 2):
                ids, ties = (batch.column(k).to_numpy() for k in (0, 1))
                order = np.lexsort((ties, ids))
                order = order[np.append(True, (np.diff(ids[order]) != 0) | (np.diff(ties[order]) != 0))]
                ids, ties = ids[order], ties[order]
                document, start, cell, path = _suffixes(batch.column(2).take(pa.array(order)), least_words)
                if not len(path):
                    continue
                by_path = np.argsort(path, kind="stable")
                ahead = np.zeros(len(path), dtype=bool)  # earliest of its path in this piece
                ahead[by_path[_runs(path[by_path])[:-1]]] = True
                again = np.flatnonzero(~ahead)
                if len(again):
                    yield _row(int(ids[0] % most), _packed(ids, ties, document[again], start[again]), None, "paths")
                sent = np.flatnonzero(ahead)
                group = first_group[cell[sent]] + (path[sent] % n_groups[cell[sent]].astype(np.uint64)).astype(np.int64)
                by_group = np.argsort(group, kind="stable")
                sent, group = sent[by_group], group[by_group]
                at = _runs(group)
                for a, b in zip(at[:-1], at[1:]):
                    some = sent[a:b]
                    yield _row(int(group[a]), _packed(ids, ties, document[some], start[some]), path[some].tobytes(), "paths")

    return run


def _part(ids: np.ndarray, ties: np.ndarray, parts: int) -> np.ndarray:
    """The part in which a document meets its marks."""
    return (mix(mix(ids.view(np.uint64)) ^ ties.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _repeats(parts: int):
    """Marks for all leaves of a group but the earliest below each deep node."""

    def marked(ids, ties, document, start) -> Iterator[pa.RecordBatch]:
        part = _part(ids, ties, parts)[document]
        order = np.argsort(part, kind="stable")
        at = _runs(part[order])
        for a, b in zip(at[:-1], at[1:]):
            some = order[a:b]
            yield _row(int(part[some[0]]), _packed(ids, ties, document[some], start[some]), None, "texts")

    def run(batches) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for places, paths in zip(batch.column(1), batch.column(2)):
                ids, ties, counts, starts = _unpacked(places.as_buffer())
                if paths.is_valid:
                    held.append((ids, ties, counts, starts.astype(np.uint32), np.frombuffer(paths.as_buffer(), np.uint64)))
                else:
                    yield from marked(ids, ties, np.repeat(np.arange(len(ids)), counts), starts)
        if not held:
            return
        ids, ties, counts, starts, paths = (np.concatenate(values) for values in zip(*held))
        held.clear()
        order = np.lexsort((ties, ids))
        new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(ties[order]) != 0))
        rank = np.empty(len(ids), dtype=np.int64)
        rank[order] = np.cumsum(new) - 1
        place = np.repeat(rank, counts) << 32 | starts
        by_path = np.argsort(paths)
        at = _runs(paths[by_path])
        place = place[by_path]
        later = np.sort(place[place > np.repeat(np.minimum.reduceat(place, at[:-1]), np.diff(at))])
        yield from marked(ids[order[new]], ties[order[new]], later >> 32, later & 0xFFFFFFFF)

    return run


def _text_packets(parts: int):
    """The texts of each piece by the part that gathers their marks."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, 2):
                ids, ties = (batch.column(k).to_numpy() for k in (0, 1))
                part = _part(ids, ties, parts)
                order = np.argsort(part, kind="stable")
                at = _runs(part[order])
                for a, b in zip(at[:-1], at[1:]):
                    some = order[a:b]
                    data, offsets = text_bytes(batch.column(2).take(pa.array(some)))
                    places = _packed(ids[some], ties[some], np.arange(b - a), np.diff(offsets))
                    yield _row(int(part[some[0]]), places, zstandard.compress(data.tobytes(), 1), "texts")

    return run


def _kept(texts: pa.Array, marks: list[list[np.ndarray]], least_words: int) -> list[pa.Array]:
    """Number of words and of removed words of each text, its repeated spans, and what is left of it."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    n_words = np.diff(firsts)
    begun = np.zeros(len(starts) + 1, dtype=np.int64)
    for at, repeated in zip(firsts, marks):
        for some in repeated:
            begun[at + some] = 1
    # a word goes if one of the last windows before it, its own included, is repeated
    total = np.cumsum(begun)[: len(starts)]
    gone = total - np.append(np.zeros(min(least_words, len(total)), np.int64), total[:-least_words]) > 0
    removed = np.append(0, np.cumsum(gone))[firsts]
    document = np.repeat(np.arange(len(texts)), n_words)
    new = np.append(True, document[1:] != document[:-1])[: len(gone)]
    opens = np.flatnonzero(gone & (new | ~np.append(False, gone[:-1])[: len(gone)]))
    closes = np.flatnonzero(gone & np.append(new[1:] | ~gone[1:], True)[: len(gone)]) + 1
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(opens, firsts), pa.int32()),
        pa.StructArray.from_arrays(
            [pa.array(opens - firsts[document[opens]]), pa.array(closes - firsts[document[opens]])], names=["start", "end"]
        ),
    )
    # a kept word takes the byte after it along as a space, but for the last one of its text
    left = np.flatnonzero(~gone)
    last = np.append(document[left][1:] != document[left][:-1], True)[: len(left)]
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts[left]] += 1
    edges[ends[left] + ~last] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    spaced = data.copy()
    spaced[ends[left][~last]] = 0x20
    lengths = np.append(0, np.cumsum(inside))[offsets]
    text = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(lengths), pa.py_buffer(spaced[inside])])
    return [pa.array(n_words), pa.array(np.diff(removed)), spans, text.cast(pa.string())]


def _cleaned(least_words: int):
    """Results for the texts of a part; the marks come first."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        marks: dict[tuple[int, int], list[np.ndarray]] = defaultdict(list)
        for batch in batches:
            for places, packet in zip(batch.column(1), batch.column(2)):
                ids, ties, counts, values = _unpacked(places.as_buffer())
                keys = list(zip(ids.tolist(), ties.tolist()))
                if not packet.is_valid:
                    for key, some in zip(keys, np.split(values.astype(np.uint32), np.cumsum(counts)[:-1])):
                        marks[key].append(some)
                    continue
                data, offsets = zstandard.decompress(packet.as_buffer()), np.append(0, np.cumsum(values))
                texts = pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), *_kept(texts, [marks.get(key, ()) for key in keys], least_words)],
                    names=["id", "n_words", "n_removed", "spans", "kept_text"],
                )

    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 20) -> DataFrame:
    """``(id, n_words, n_removed, spans, kept_text)`` for each row; the id must be an integer or null.

    ``spans`` are the ranges of removed words, from ``start`` up to but without ``end``.  ``kept_text`` has
    the words left, parted by one space.
    """
    spark = docs.sparkSession
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text_col).alias("tie"), F.col(text_col).alias("text")
    )
    # at most one row for each cell
    rows = texts.mapInArrow(_cell_counts(least_words), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 << CELLS_LOG2, dtype=np.int64)
    for row in rows:
        counts[row["cell"]] = row["n"]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quota = max(1, min(GROUP_SUFFIXES, -(-int(counts.sum()) // partitions)))
    first_group, n_groups = (np.cumsum(counts) - counts) // quota, np.maximum(1, -(-counts // quota))

    marks = (
        texts.mapInArrow(_leaves(first_group, n_groups, least_words), _LEAVES)
        .repartitionById(int((first_group + n_groups).max()), F.col("part"))
        .mapInArrow(_repeats(partitions), _PACKETS)
    )
    return (
        marks.union(texts.mapInArrow(_text_packets(partitions), _PACKETS))
        .repartitionById(partitions, F.col("part"))
        .sortWithinPartitions(F.col("texts").isNotNull())
        .mapInArrow(
            _cleaned(least_words),
            "id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text string",
        )
        .withColumn("id", F.when(F.col("id") != _NO_ID, F.col("id")).cast(kind))
        .withColumnRenamed("id", id_col)
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, those removed as repeated, and a digest of the text that is left."""
    found = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans")
