"""Finds benchmark items inside training documents, also where they were edited.

1. The word pairs of all items are counted over all documents.
2. Smith-Waterman alignment of words scores an item against a text: +1 for an equal word, -1 for a
   changed, missing or added one.  Each gap between runs of equal words costs a point, so a score of s
   takes at least s - 1 pairs of the item.  A text with that many misses some pairs, but never all of
   the rarest (words - s + 1): these are the seeds.  Edits cannot hide an item, and seeds are rare.
3. An item is aligned where a document has a seed and enough of the other pairs around it.

An item is found where the score reaches half of its words, or 25 for long items.  Items of fewer
than six words are too common to count as leaks and are never found.  Null texts have no words.

Documents are read twice and never shuffled: tasks hold the items.  Items are taken in blocks of at
most about four million words, so a benchmark of any size fits; each block adds two readings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import window_hashes, word_hashes

SEED_WORDS = 2
LEAST_WORDS = 6
ENOUGH_WORDS = 25
BLOCK_WORDS = 4_000_000
MATCHES = "item_id {kind}, score long, item_words long, first_word long, last_word long"


class HashIndex:
    """Finds which of many 64-bit hashes belong to a fixed set; a bitmap answers nearly all of them."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.bits = np.uint64(64 - max(16, int(len(self.hashes)).bit_length() + 6))
        self.bitmap = np.zeros(1 << (64 - int(self.bits)), dtype=bool)
        self.bitmap[self.hashes >> self.bits] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a member, and which member each one is."""
        places = np.flatnonzero(self.bitmap[hashes >> self.bits])
        if not len(self.hashes):
            return places, places
        member = np.minimum(np.searchsorted(self.hashes, hashes[places]), len(self.hashes) - 1)
        right = self.hashes[member] == hashes[places]
        return places[right], member[right]


@dataclass
class Items:
    """A block of benchmark items: their word hashes, and the places of their seeds."""

    ids: list
    words: list[np.ndarray]
    windows: list[np.ndarray]
    seeds: HashIndex
    seed_items: np.ndarray
    seed_places: np.ndarray
    seed_starts: np.ndarray


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: its score, and the ends (exclusive) of the aligned parts."""
    steps = np.arange(len(text) + 1, dtype=np.int32)
    row = np.zeros(len(text) + 1, dtype=np.int32)
    best = (0, 0, 0)
    for at, word in enumerate(item):
        new = np.maximum(row - 1, 0)
        np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (int(row[top]), at + 1, top)
    return best


def least_score(n_words: int) -> int:
    """The score from which an item of so many words counts as found; short items must match word for word."""
    return min(n_words, max(LEAST_WORDS, min((n_words + 1) // 2, ENOUGH_WORDS)))


def rare_seeds(counts: np.ndarray) -> np.ndarray:
    """Places of the rarest windows, of which a text that holds the item has at least one.

    Windows that occur nowhere are among the rarest, but cannot be met.
    """
    n_words = len(counts) + SEED_WORDS - 1
    rarest = np.argsort(counts, kind="stable")[: n_words - least_score(n_words) + 1]
    return np.sort(rarest[counts[rarest] > 0])


def _count_windows(index):
    def run(batches):
        for batch in batches:
            words, firsts = word_hashes(batch.column(0))
            _, member = index.value.find(_within_texts(words, firsts))
            found, n = np.unique(member, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(index.value.hashes[found].view(np.int64)), pa.array(n.astype(np.int64))], names=["seed", "n"]
            )

    return run


def _within_texts(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Window hashes by the place of their first word; zero for those that reach into the next text."""
    windows = np.zeros(len(words), dtype=np.uint64)
    windows[: max(0, len(words) - SEED_WORDS + 1)] = window_hashes(words, SEED_WORDS)
    for k in range(1, SEED_WORDS):
        ends = firsts[1:] - k
        windows[ends[ends >= 0]] = 0
    return windows


def _blocks(docs: DataFrame, benchmark: DataFrame, text_col: str, least_words: int = SEED_WORDS) -> Iterator[Items]:
    """The items of at least so many words in blocks that fit in a task's memory, with their seeds."""
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // (8 * BLOCK_WORDS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        hashes, firsts = word_hashes(pa.array([r.text for r in rows], pa.string()))
        words = [hashes[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
        long = [k for k, w in enumerate(words) if len(w) >= least_words]
        ids, words = [rows[k].item_id for k in long], [words[k] for k in long]
        if not words:
            continue
        windows = [window_hashes(w, SEED_WORDS) for w in words]
        index = HashIndex(np.concatenate(windows))
        counted = (
            docs.select(text_col)
            .mapInArrow(_count_windows(spark.sparkContext.broadcast(index)), "seed long, n long")
            .groupBy("seed")
            .agg(F.sum("n").alias("n"))
            .collect()
        )
        counts = np.zeros(len(index.hashes), dtype=np.int64)
        if counted:
            counts[np.searchsorted(index.hashes, np.array([r.seed for r in counted], np.int64).view(np.uint64))] = [
                r.n for r in counted
            ]
        places = [rare_seeds(counts[np.searchsorted(index.hashes, w)]) for w in windows]
        seed_hashes = np.concatenate([w[p] for w, p in zip(windows, places)])
        order = np.argsort(seed_hashes, kind="stable")
        seeds = HashIndex(seed_hashes)
        yield Items(
            ids,
            words,
            windows,
            seeds,
            np.repeat(np.arange(len(words)), [len(p) for p in places])[order],
            np.concatenate(places)[order],
            np.searchsorted(seed_hashes[order], np.append(seeds.hashes, seeds.hashes[-1:]), side="left"),
        )


def _found(items: Items, text: np.ndarray, places: np.ndarray, members: np.ndarray) -> Iterator[tuple]:
    """Items aligned with one text: (item, score, item words, first word, last word)."""
    starts = items.seed_starts[members]
    ends = np.append(items.seed_starts[1:-1], len(items.seed_items))[members]
    repeats = ends - starts
    entry = np.repeat(starts - np.concatenate([[0], np.cumsum(repeats)[:-1]]), repeats) + np.arange(repeats.sum())
    item = items.seed_items[entry]
    begin = np.repeat(places, repeats) - items.seed_places[entry]
    order = np.lexsort((begin, item))
    item, begin = item[order], begin[order]
    at = 0
    while at < len(item):
        words = items.words[item[at]]
        slack = len(words) - least_score(len(words))
        stop = at + 1
        while stop < len(item) and item[stop] == item[at] and begin[stop] - begin[stop - 1] <= len(words) + 2 * slack:
            stop += 1
        part = max(0, begin[at] - slack), min(len(text), begin[stop - 1] + len(words) + slack)
        for score, first, last in _places(words, items.windows[item[at]], text, *part):
            yield items.ids[item[at]], score, len(words), first, last
        at = stop


def _places(words: np.ndarray, windows: np.ndarray, text: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """Score, first and last word of each place between two words of a text that holds the item."""
    least, parts = least_score(len(words)), [(low, high)]
    while parts:
        low, high = parts.pop()
        part = text[low:high]
        if np.isin(windows, window_hashes(part, SEED_WORDS)).sum() < least - 1:
            continue
        score, item_end, text_end = align(words, part)
        if score >= least:
            _, _, length = align(words[:item_end][::-1], part[:text_end][::-1])
            first, end = low + text_end - length, low + text_end
            yield score, first, end - 1
            parts += [(low, first), (end, high)]


def _matches(items: Items, texts: pa.Array) -> Iterator[tuple[int, tuple]]:
    """(row, match) for each item found in a batch of texts."""
    for first in range(0, len(texts), 256):
        words, firsts = word_hashes(texts.slice(first, 256))
        places, members = items.seeds.find(_within_texts(words, firsts))
        cuts = np.searchsorted(places, firsts)
        for row in np.flatnonzero(cuts[1:] > cuts[:-1]):
            own = slice(cuts[row], cuts[row + 1])
            text = words[firsts[row] : firsts[row + 1]]
            for match in _found(items, text, places[own] - firsts[row], members[own]):
                yield first + int(row), match


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each place in a document that holds an item: its id, the item, score and word span.

    Items of fewer than ``LEAST_WORDS`` words are found where they stand word for word; those of a single
    word are not searched.  Repeated rows of either table give repeated matches.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = MATCHES.format(kind=kind)
    names = [field.split()[0] for field in fields.split(", ")]
    schema = f"{id_col} {source.schema['id'].dataType.simpleString()}, {fields}"

    def search(items):
        def run(batches):
            for batch in batches:
                found = list(_matches(items.value, batch.column(1)))
                columns = list(zip(*(match for _, match in found))) or [[]] * len(names)
                ids = batch.column(0).take(pa.array([row for row, _ in found], pa.int64()))
                types = [item_type, *[pa.int64()] * (len(names) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c, t) for c, t in zip(columns, types))], names=[id_col, *names]
                )

        return run

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    share = docs.sparkSession.sparkContext.broadcast
    out = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(source, benchmark, "text"):
        out = out.union(source.mapInArrow(search(share(items)), schema))
    return out


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of at least so many words, columns unchanged.

    Shorter items are phrases that clean documents hold too.
    """
    at = docs.columns.index(text_col)

    def clean(items):
        def run(batches):
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, _ in _matches(items.value, batch.column(at))]] = False
                yield batch.filter(pa.array(keep))

        return run

    out = docs
    for items in _blocks(docs, benchmark, text_col, least_words):
        out = out.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(items)), docs.schema)
    return out


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
