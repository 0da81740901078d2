"""Token ids of documents in compact binary files, in document order.

A file holds whole documents.  Its ids are replaced by their frequency rank in the file, and a
rank takes one to four bytes: nearly all tokens then take one or two.  The lengths stand apart in
control bytes, four to a byte, so numpy decodes a file with table lookups and no loop over tokens.

Layout, little-endian: ``TOKN``, crc32 of the rest, then the numbers of documents, tokens, distinct
token ids and bytes of document ids (unsigned 64-bit each), the document ids (an Arrow schema and
batch), the token ids by rank (32-bit), tokens per document (64-bit), control bytes, and rank bytes.

Documents are ordered by id, null first, then by a hash of the text; repeated rows are all written.
A null text counts as empty and still gets its end id.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared_files import file_system, new_folder, write_file
from tillroll.llm.word_codes import word_codes
from tillroll.llm.words import pieces
from tillroll.session import stored

MAGIC = b"TOKN"
END_ID = 1
FILE_TOKENS = 4_000_000
MOST_KEPT_WORDS = 1_500_000
READ_TASKS = 10_000

#: Lengths of the four ranks that a control byte describes.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.int64) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and rank bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    codes[: len(ranks)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4, dtype=np.uint8)[None, :] < lengths[:, None]
    return control, ranks.view(np.uint8).reshape(-1, 4)[used]


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    lengths = _LENGTHS[control].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    out = data[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        out[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return out


def pack(ids: np.ndarray, counts: np.ndarray, doc_ids: pa.Array) -> list[bytes]:
    """A file's content from all its token ids, and the id and number of tokens of each document."""
    frequency = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    by_rank = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)].astype("<u4")
    rank_of = np.zeros(len(frequency), dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    control, data = encode_ranks(rank_of[ids])
    table = pa.RecordBatch.from_arrays([doc_ids], names=["doc_id"])
    names = table.schema.serialize().to_pybytes() + table.serialize().to_pybytes()
    parts = [
        struct.pack("<QQQQ", len(counts), len(ids), len(by_rank), len(names)),
        names,
        by_rank.tobytes(),
        counts.astype("<u8").tobytes(),
        control.tobytes(),
        data.tobytes(),
    ]
    check = 0
    for part in parts:
        check = zlib.crc32(part, check)
    return [MAGIC, struct.pack("<I", check), *parts]


def unpack(content: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All token ids of a file, and the number of tokens and id of each document."""
    if content[:4] != MAGIC or struct.unpack_from("<I", content, 4)[0] != zlib.crc32(memoryview(content)[8:]):
        raise ValueError("not a complete token file")
    n_docs, n_ids, n_ranks, n_names = struct.unpack_from("<QQQQ", content, 8)
    names = pa.BufferReader(content[40 : 40 + n_names])
    doc_ids = pa.ipc.read_record_batch(names, pa.ipc.read_schema(names)).column(0)
    at = 40 + n_names
    by_rank = np.frombuffer(content, "<u4", n_ranks, at)
    counts = np.frombuffer(content, "<u8", n_docs, at + 4 * n_ranks).astype(np.int64)
    rest = np.frombuffer(content, np.uint8, offset=at + 4 * n_ranks + 8 * n_docs)
    controls = -(-n_ids // 4)
    return by_rank[decode_ranks(rest[:controls], rest[controls:], n_ids)], counts, doc_ids


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    Such a tokenizer gives a text the ids of its words in order, so known words are looked up.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.starts, self.lengths = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.ids, self.used = np.zeros(1 << 18, np.uint32), 0

    def _learn(self, words: list[str]) -> None:
        """Encode new words, some thousands in one text: offsets tell which ids belong to which word."""
        for at in range(0, len(words), 5000):
            some = words[at : at + 5000]
            encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.cumsum([0, *(len(w) + 1 for w in some)])
            owner = np.searchsorted(begins, [start for start, _ in encoded.offsets], side="right") - 1
            lengths = np.bincount(owner, minlength=len(some))
            known, need = len(self.places), self.used + len(encoded.ids)
            while need > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            while known + len(some) > len(self.starts):
                self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
                self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
            self.ids[self.used : need] = encoded.ids
            self.starts[known : known + len(some)] = self.used + np.cumsum(lengths) - lengths
            self.lengths[known : known + len(some)] = lengths
            self.places.update(zip(some, range(known, known + len(some))))
            self.used = need

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``end_id``, and the number of ids of each."""
        if max(len(self.places), self.used // 8) > MOST_KEPT_WORDS:  # long words have many ids
            self.forget()
        numbers, distinct, firsts = word_codes(texts)
        occurs = np.zeros(len(distinct), dtype=bool)
        occurs[numbers] = True
        word = (np.cumsum(occurs) - 1)[numbers]
        words = distinct.filter(pa.array(occurs)).to_pylist()
        find = lambda: np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        places = find()
        if (missing := np.flatnonzero(places < 0)).size:
            self._learn([words[k] for k in missing])
            places = find()
        lengths = self.lengths[places][word]
        after = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(self.starts[places][word] - after[:-1], lengths) + np.arange(after[-1])]
        closes = after[firsts[1:]]
        return np.insert(ids, closes, end_id), np.diff(closes, prepend=0) + 1


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The process's encoder: it keeps its words from task to task."""
    return WordEncoder(definition)


def release_encoder() -> None:
    """Give back the memory of the process's encoder.

    Spark's Python processes outlive the job that wrote the files, and the words of large texts
    would take hundreds of megabytes from every later step.
    """
    word_encoder.cache_clear()
    pa.default_memory_pool().release_unused()


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Write all documents as token files; one row per file in document order.

    ``first_token`` is the number of ids in all earlier files.  Only files named here belong to the
    result: an attempt that was lost may have left others in the folder.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = word_encoder(definition.value)
        part, ids, counts, doc_ids, size, number = TaskContext.get().partitionId(), [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            per_doc = np.concatenate(counts)
            content = pack(np.concatenate(ids), per_doc, pa.array(doc_ids, id_arrow))
            path = write_file(folder, f"{part:06d}-{number:04d}", content)
            row = [part, number, path, len(per_doc), int(per_doc.sum())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        for whole in batches:
            for batch in pieces(whole, 1):
                more, lengths = encoder.encode(batch.column(1), end_id)
                ids.append(more)
                counts.append(lengths)
                doc_ids += batch.column(0).to_pylist()
                size += len(more)
                if size >= FILE_TOKENS:
                    yield flush()
                    ids, counts, doc_ids, size, number = [], [], [], 0, number + 1
        if ids:
            yield flush()

    from pyspark.sql.pandas.types import to_arrow_type

    names = ["part", "number", "path", "n_docs", "n_tokens"]
    id_arrow = to_arrow_type(docs.schema[id_col].dataType)
    types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    ordered = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("id", "tie")
        .sortWithinPartitions("id", "tie")
        .select("id", "text")
    )
    files = stored(
        ordered.mapInArrow(write, "part int, number int, path string, n_docs long, n_tokens long")
    )
    # one short row per file, so a single task can add them up
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    first = files.select("part", "number", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"))
    return files.join(first, ["part", "number"])


def _documents(id_col: str):
    def run(batches) -> Iterator[pa.RecordBatch]:
        release_encoder()  # all files are written by now
        for batch in batches:
            for row in range(batch.num_rows):
                store, path = file_system(batch.column(0)[row].as_py())
                with store.open_input_stream(path) as source:
                    ids, counts, doc_ids = unpack(source.read())
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends - counts, ends)]
                starts = batch.column(1)[row].as_py() + ends - counts
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts), pa.array(counts), pa.array(sums, pa.int64())],
                    names=[id_col, "start", "n_tokens", "ids_crc32"],
                )

    return run


def read_token_files(files: DataFrame, id_col: str = "doc_id", id_type: str = "long") -> DataFrame:
    """Per document of the given files: its first id's place among all ids, number of ids, and their crc32.

    ``id_type`` is the type of the document ids that were written.
    """
    tasks = max(1, min(READ_TASKS, files.count()))
    return (
        files.select("path", "first_token")
        .repartition(tasks)
        .mapInArrow(_documents(id_col), f"{id_col} {id_type}, start long, n_tokens long, ids_crc32 long")
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and returns what reads back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, default_tokenizer(), new_folder(spark, "token-files")))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
