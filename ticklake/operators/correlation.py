"""How closely prices that tick at different times move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.time import floor_div

HOUR_US = 3_600_000_000


def _hourly_changes(ticks: DataFrame) -> DataFrame:
    """Per ticker its first hour, and its price changes in each later hour in which any ticker ticked.

    An hour without own ticks keeps the former close, so its change is 0. Hours in which nothing ticked at
    all aren't listed, so a stray time far in the future costs nothing. Changes run from new to old.
    """
    filled = ticks.where("ticker IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL")
    hour = floor_div(F.unix_micros("event_time"), HOUR_US)
    closes = filled.groupBy("ticker", hour.alias("hour")).agg(F.max_by("price", F.struct("event_time", "seq")).alias("close"))
    by_hour = Window.partitionBy("ticker").orderBy("hour")
    own = closes.select("ticker", "hour", (F.col("close") - F.lag("close").over(by_hour)).alias("change"))
    active = own.agg(F.collect_set("hour").alias("hours"))
    tickers = own.groupBy("ticker").agg(F.min("hour").alias("first")).join(F.broadcast(active))
    later = F.filter("hours", lambda h: h > F.col("first"))
    grid = tickers.select("ticker", "first", F.array_max("hours").alias("last"), F.explode_outer(later).alias("hour"))
    series = grid.join(own, ["ticker", "hour"], "left").groupBy("ticker", "first", "last")
    dated = F.collect_list(F.when(F.col("hour").isNotNull(), F.struct((-F.col("hour")).alias("age"), F.coalesce("change", F.lit(0.0)).alias("change"))))
    return series.agg(F.array_sort(dated)["change"].alias("changes"))


def correlate_tickers(ticks: DataFrame) -> DataFrame:
    """Pearson's correlation of the hourly price changes of each two tickers, over their common hours.

    It is NULL with fewer than two common hours, or where one side's changes are all equal. The ticks are
    reduced to one list per ticker; each pair of tickers, a row of the result, is then one computation.
    """
    series = _hourly_changes(ticks)
    a = series.select(F.col("ticker").alias("ticker_a"), F.col("first").alias("first_a"), F.col("changes").alias("a"), "last")
    b = series.select(F.col("ticker").alias("ticker_b"), F.col("first").alias("first_b"), F.col("changes").alias("b"))
    shared = F.least(F.size("a"), F.size("b"))
    pairs = a.join(b, F.col("ticker_a") < F.col("ticker_b")).select(
        "ticker_a", "ticker_b", (F.col("last") - F.greatest("first_a", "first_b")).alias("hours"),
        F.slice("a", F.lit(1), shared).alias("a"), F.slice("b", F.lit(1), shared).alias("b"),
    )
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    means = pairs.withColumns({f"mean_{c}": F.try_divide(total(F.col(c)), F.col("hours")) for c in "ab"})
    quiet = F.col("hours") - F.size("a")  # common hours in which nothing ticked

    def moment(x: str, y: str):
        both = F.zip_with(x, y, lambda u, v: (u - F.col(f"mean_{x}")) * (v - F.col(f"mean_{y}")))
        return total(both) + quiet * F.col(f"mean_{x}") * F.col(f"mean_{y}")

    def varies(x: str):
        return (F.array_max(x) != F.array_min(x)) | ((quiet > 0) & (F.array_max(x) != 0))

    known = (F.col("hours") >= 2) & varies("a") & varies("b")
    return means.select(
        "ticker_a", "ticker_b", "hours",
        F.when(known, moment("a", "b") / F.sqrt(moment("a", "a") * moment("b", "b"))).alias("correlation"),
    )
