"""Where a fresh stream read begins on each shard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LATEST, TRIM_HORIZON = "LATEST", "TRIM_HORIZON"


def start_filter(position: str = LATEST, t0: dt.datetime | str | None = None) -> Column:
    """Rows a read starting at ``position`` sees.

    ``TRIM_HORIZON`` reads every retained record; ``LATEST`` reads only records arriving
    strictly after the start time ``t0`` (default: now).
    """
    if position == TRIM_HORIZON:
        return F.lit(True)
    if position != LATEST:
        raise ValueError(f"unknown start position {position!r}")
    start = F.current_timestamp() if t0 is None else F.lit(t0).cast("timestamp")
    return F.col("arrival_time") > start
