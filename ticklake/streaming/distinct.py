"""Drop repeated stream records, remembering sequence numbers in a few bytes each."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: Sequence numbers that share one state value differ in their last so many bits only.
BLOCK_BITS = 38


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Sorted numbers as their compressed differences; equal bytes of all differences lie together."""
    steps = np.diff(numbers, prepend=0).astype("<u8")
    return zlib.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<u8")[:, 0]
    return np.cumsum(steps.astype(np.int64))


class _SeenNumbers(StatefulProcessor):
    """Lets the first record of each sequence number pass and remembers the number."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", "numbers binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = self._seen.get()
        seen = before = unpack_numbers(held[0]) if held else np.zeros(0, np.int64)
        for batch in rows:
            batch = batch.drop_duplicates("seq")
            numbers = batch["seq"].to_numpy(np.int64) & ((1 << BLOCK_BITS) - 1)
            fresh = ~np.isin(numbers, seen)
            if fresh.any():
                seen = np.union1d(seen, numbers[fresh])
                yield batch.loc[fresh]
        if seen is not before:
            self._seen.update((pack_numbers(seen),))

    def close(self) -> None:
        pass


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which this state needs; later ones as before."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def _once_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop_duplicates("seq")


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """Each record of an envelope stream once, however late its copies arrive, also after a restart.

    Records are told apart by ``seq``. The state holds the numbers of a span of the stream together,
    as compressed differences, which take a few bytes a record, and needs no watermark. Copies that
    arrive together are dropped before the shuffle, so a record sent very often doesn't burden one task.
    Start the query inside ``rocksdb_state``.
    """
    schema = envelopes.schema
    once = envelopes.mapInPandas(_once_each, schema).withColumn("_block", F.shiftright("seq", BLOCK_BITS))
    return once.groupBy("_block").transformWithStateInPandas(_SeenNumbers(), schema, outputMode="Append", timeMode="None")
