"""Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str],
                 least_rows: int = 0) -> Iterator[pa.Table]:
    """Tables of at least ``least_rows`` rows that never split a run of equal keys.

    The rows must arrive sorted by ``keys``, which are integer columns without
    NULLs.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if held and any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns)):
            changes = np.append(0, changes)
        if changes.size and rows + changes[-1] >= least_rows:
            done = [*held, batch.slice(0, changes[-1])]
            yield pa.Table.from_batches(done)
            held, rows = [], 0
            batch = batch.slice(changes[-1])
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)
