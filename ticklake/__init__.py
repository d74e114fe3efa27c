"""ticklake: land stock-tick event streams in analytical tables and measure their freshness.

The package is organised by role:

* ``sources``    -- readers for the stream envelopes, the keyed change table, the JSON
                    table listing, checkpoints, metrics and the producer log.
* ``functions``  -- Column expressions: payload decoding and encoding, epoch and
                    commit-stamp conversions.
* ``operators``  -- DataFrame -> DataFrame transformations (decode, upsert, compaction,
                    expiry, statistics, monitoring).
* ``streaming``  -- Structured Streaming ingest jobs and stateful running views.
* ``plans``      -- whole jobs that read a data folder and return a DataFrame.
"""

__version__ = "0.1.0"
