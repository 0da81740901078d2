"""Runs of rows with equal keys, taken from sorted Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _changes(batch: pa.RecordBatch, keys: int) -> np.ndarray:
    """Indexes of the rows whose first ``keys`` columns differ from the row before."""
    differs = np.zeros(batch.num_rows - 1, dtype=bool)
    for column in batch.columns[:keys]:
        differs |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(differs) + 1


def sorted_runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Each run of rows that agree in the first ``keys`` columns, also where it spans batches.

    The batches are sorted by these columns and hold no null there.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *_changes(batch, keys), batch.num_rows]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(start, stop - start))
            if stop < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
