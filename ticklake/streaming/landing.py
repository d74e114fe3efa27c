"""Publishing stream records into a landing folder read by the file stream source.

Records are written in ``seq`` order as a sequence of files, one Spark write per slice, so
the stream source (oldest file first) delivers them in order, ``max_files_per_trigger``
files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.schemas import ENVELOPE


def land_envelopes(envelopes: DataFrame, landing: str, slices: int = 8) -> str:
    """Write the records to ``landing`` in ``slices`` of consecutive ``seq`` ranges.

    A small slice becomes one file; adaptive execution leaves a large one in several.
    """
    env = envelopes.select(*[f.name for f in ENVELOPE.fields])
    lo, hi = env.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return landing
    width = (hi - lo) // slices + 1
    for i in range(slices):
        start, stop = lo + i * width, lo + (i + 1) * width
        part = env.where((F.col("seq") >= start) & (F.col("seq") < stop))
        part.repartitionByRange("seq").sortWithinPartitions("seq").write.mode("append").parquet(landing)
    return landing
