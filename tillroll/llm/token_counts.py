"""Counts word pieces without building them.

Each word is cut greedily: always the longest vocabulary entry comes next.  The vocabulary is a
trie.  A node's failure link names the node that remains after the longest entries of its
string have been cut off, and how many entries that takes is stored beside it.  A word is thus read
once, byte by byte, and its number of pieces is the sum of the numbers met on the way.

Entries are bytes, and a word starts with the space before it, as byte-level vocabularies have it.
All single bytes must be entries, so every word can be cut.  A null text has no words.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import EXACT, pieces, span_hashes, text_bytes, word_spans

LONG_WORD = 64


@dataclass
class PieceCounter:
    """The automaton as arrays: sorted steps (node * 256 + byte) with their ends, failure links and counts."""

    steps: np.ndarray
    ends: np.ndarray
    failure: np.ndarray
    popped: np.ndarray

    @classmethod
    def build(cls, vocabulary: list[bytes]) -> PieceCounter:
        children: list[dict[int, int]] = [{}]
        entry = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    entry.append(False)
                node = children[node][byte]
            entry[node] = bool(piece)
        if len(children[0]) < 256 or not all(entry[child] for child in children[0].values()):
            raise ValueError("the vocabulary must hold all single bytes")
        failure, popped = [0] * len(children), [0] * len(children)
        level = [0]
        while level:
            following = []
            for node in level:
                for byte, child in children[node].items():
                    following.append(child)
                    if entry[child]:
                        popped[child] = 1
                        continue
                    rest, n = failure[node], popped[node]
                    while byte not in children[rest]:
                        n += popped[rest]
                        rest = failure[rest]
                    failure[child], popped[child] = children[rest][byte], n
            level = following
        steps = {node * 256 + byte: child for node, own in enumerate(children) for byte, child in own.items()}
        keys = np.array(sorted(steps), dtype=np.int64)
        return cls(keys, np.array([steps[k] for k in keys.tolist()]), np.array(failure), np.array(popped))

    def _advance(self, nodes: np.ndarray, counts: np.ndarray, which: np.ndarray, read: np.ndarray) -> None:
        while len(which):
            keys = nodes[which] * 256 + read
            at = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
            known = self.steps[at] == keys
            nodes[which[known]] = self.ends[at[known]]
            which, read = which[~known], read[~known]
            counts[which] += self.popped[nodes[which]]
            nodes[which] = self.failure[nodes[which]]

    def _long(self, word: bytes) -> int:
        if not hasattr(self, "lookup"):
            self.lookup = dict(zip(self.steps.tolist(), self.ends.tolist()))
            self.links = list(zip(self.failure.tolist(), self.popped.tolist()))
        node, n = 0, 0
        for byte in b" " + word:
            while (end := self.lookup.get(node * 256 + byte)) is None:
                node, more = self.links[node]
                n += more
            node = end
        while node:
            node, more = self.links[node]
            n += more
        return n

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word; all words advance by one byte at a time."""
        lengths = ends - starts
        nodes, counts = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        short = np.flatnonzero(lengths <= LONG_WORD)
        self._advance(nodes, counts, short, np.full(len(short), 32))
        for place in range(int(lengths[short].max(initial=0))):
            short = short[lengths[short] > place]
            self._advance(nodes, counts, short, data[starts[short] + place].astype(np.int64))
        left = np.flatnonzero(nodes)
        while len(left):
            counts[left] += self.popped[nodes[left]]
            nodes[left] = self.failure[nodes[left]]
            left = left[nodes[left] > 0]
        for k in np.flatnonzero(lengths > LONG_WORD):
            counts[k] = self._long(data[starts[k] : ends[k]].tobytes())
        return counts


def read_vocabulary(path: str) -> list[bytes]:
    """Entries of a rank file: one per line, base64 and rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, vocabulary: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)`` for each row; each distinct word of a batch is cut once."""
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter.build(vocabulary))

    def run(batches):
        for whole in batches:
            for batch in pieces(whole, 1):
                data, offsets = text_bytes(batch.column(1))
                starts, ends, firsts = word_spans(data, offsets)
                _, one, word = np.unique(span_hashes(data, starts, ends, EXACT), return_index=True, return_inverse=True)
                before = np.append(0, np.cumsum(counter.value.count(data, starts[one], ends[one])[word]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(firsts)), pa.array(np.diff(before[firsts]))],
                    names=[id_col, "n_words", "n_tokens"],
                )

    source = docs.select(F.col(id_col), F.col(text_col))
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"{id_col} {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pieces of every document under a public byte-level vocabulary."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
