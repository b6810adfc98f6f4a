"""Digests over all rows of a key in order, without gathering them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType


def digests_in_order(
    df: DataFrame, key: str, order: Sequence[str], hashed: Sequence[str], summed: Sequence[str] = (), between: str = ""
) -> DataFrame:
    """For every ``key``, SHA-256 digests over text columns and sums of whole-number columns, all its rows in ``order``.

    ``between`` stands between the texts of successive rows. Rows are hashed as
    they pass in sorted order, so a key may have any number of them. Returns
    (key, ``hashed`` as lowercase hex, ``summed``); null texts count as empty.
    """
    rows = df.select(key, *order, *hashed, *summed).repartition(key).sortWithinPartitions(key, *order).select(key, *hashed, *summed)
    schema = StructType([rows.schema[0]])
    for name in hashed:
        schema.add(name, StringType())
    for name in summed:
        schema.add(name, LongType())
    apart = between.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, current, state, totals = None, None, None, []

        def finished(done: list) -> pa.RecordBatch:
            columns = list(zip(*done))
            kinds = [kind, *[pa.string()] * len(hashed), *[pa.int64()] * len(summed)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

        for batch in batches:
            kind, done = batch.column(0).type, []
            columns = [c.to_pylist() for c in batch.columns]
            for value, *rest in zip(*columns):
                if state is None or value != current:
                    if state is not None:
                        done.append((current, *[s.hexdigest() for s in state], *totals))
                    current, state, totals = value, [hashlib.sha256() for _ in hashed], [0] * len(summed)
                elif apart:
                    for s in state:
                        s.update(apart)
                for s, text in zip(state, rest):
                    s.update((text or "").encode())
                totals = [t + (n or 0) for t, n in zip(totals, rest[len(hashed) :])]
            if done:
                yield finished(done)
        if state is not None:
            yield finished([(current, *[s.hexdigest() for s in state], *totals)])

    return rows.mapInArrow(run, schema)
