"""Delete runs of lines that an earlier document, or the same one, already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.session import stage

#: Repeated runs of fewer words stay: headings, greetings and the like repeat by nature.
MIN_WORDS = 50


def _ranked(classes: DataFrame, by: list[str]) -> DataFrame:
    """Number classes in sort order; written, so that every reader sees the same numbers."""
    return stage(classes.orderBy(*by).withColumn("rank", F.monotonically_increasing_id()), "line_ranks")


def _level(pairs: DataFrame, classes: DataFrame, by: list[str]) -> DataFrame:
    return pairs.join(classes.select(*by, F.col("rank").alias("_rank")), by).drop("rank").withColumnRenamed("_rank", "rank")


def repeated_runs(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated line runs: row, start, end (line numbers, inclusive).

    ``lines`` has row (a document's key), place (what orders documents), line (number), words and
    the line's identity in h1 and h2. The suffixes that start at each line are sorted by prefix
    doubling: ranks over the first line, then over 1 + 1, 2 + 2, ... lines, where a rank pairs
    the ranks of both halves. Suffixes that share their first n lines form an interval of the
    suffix array. Only intervals of two or more suffixes go on to the next round.

    Every repeated run of ``min_words`` words or more is covered by windows that just reach that
    many words, growing forwards or backwards from some line. A window of n lines is known by the
    ranks of its first and its last 2^k lines (2^k <= n < 2^(k+1)), so each interval is found with
    one aggregate; its earliest suffix is the original. Since windows have at most
    ``min_words`` lines, the number of rounds is the same for every input.
    """
    identity = ["h1", "h2"]
    shared = lines.groupBy(*identity).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    held = lines.join(_ranked(shared, identity), identity).drop(*identity).dropDuplicates(["row", "line"])
    held = stage(held, "line_repeats")

    levels = [held.select("row", "line", "rank", F.lit(0).alias("level"))]
    level = levels[0].drop("level")
    for k in range(1, min_words.bit_length()):
        half = 1 << (k - 1)
        ahead = Window.partitionBy("row").orderBy("line").rangeBetween(half, half)
        pairs = stage(level.withColumn("next", F.first("rank").over(ahead)).where("next IS NOT NULL"), "line_pairs")
        both = ["rank", "next"]
        classes = pairs.groupBy(*both).agg(F.count("*").alias("n")).where("n > 1").drop("n")
        renamed = classes.withColumnsRenamed({"rank": "first"})
        classes = _ranked(renamed, ["first", "next"])
        level = stage(_level(pairs.withColumnRenamed("rank", "first"), classes, ["first", "next"]).select("row", "line", "rank"), "line_levels")
        if level.isEmpty():
            break
        levels.append(level.withColumn("level", F.lit(k)))

    ranks = levels[0]
    for level in levels[1:]:
        ranks = ranks.unionByName(level)

    so_far = Window.partitionBy("row").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    counted = held.withColumn("upto", F.sum("words").over(so_far)).withColumn("from", F.col("upto") - F.col("words"))
    onward = Window.partitionBy("row").orderBy("from").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("row").orderBy("upto").rangeBetween(1 - min_words, 0)
    forwards = counted.select("row", "place", F.col("line").alias("start"), F.max("line").over(onward).alias("end"), F.count("*").over(onward).alias("n"), F.sum("words").over(onward).alias("sum"))
    backwards = counted.select("row", "place", F.min("line").over(back).alias("start"), F.col("line").alias("end"), F.count("*").over(back).alias("n"), F.sum("words").over(back).alias("sum"))
    windows = forwards.unionByName(backwards).where((F.col("sum") >= min_words) & (F.col("end") - F.col("start") + 1 == F.col("n")))
    windows = windows.select("row", "place", "start", "end", (F.length(F.bin("n")) - 1).alias("level")).distinct()
    windows = windows.withColumn("last", F.expr("end + 1 - shiftleft(1, level)"))

    def at(line: str, into: str) -> DataFrame:
        return ranks.select("row", "level", F.col("line").alias(line), F.col("rank").alias(into))

    runs = windows.join(at("start", "head"), ["row", "level", "start"]).join(at("last", "tail"), ["row", "level", "last"])
    runs = stage(runs.withColumn("n", F.col("end") - F.col("start")), "line_runs")
    interval = ["n", "head", "tail"]
    original = F.min(F.struct("place", "row", "start")).alias("original")
    groups = stage(runs.groupBy(*interval).agg(original, F.count("*").alias("copies")).where("copies > 1"), "line_intervals")
    later = (F.col("original.row") != F.col("row")) | (F.col("original.start") != F.col("start"))
    return runs.join(groups, interval).where(later).select("row", "start", "end")


def delete_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without later copies of line runs, and with ``removed``, what was taken out.

    Copies are ordered by document id (a null id comes first), then by line. An empty line counts
    as one word. ``removed`` lists stretches of lines (start, end, from 0) and is empty for an
    untouched document; when all its lines go, the text is empty. Null texts stay null. Rows
    equal in id and text are one document: they are treated alike and aren't each other's copies.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    exploded = documents.select(key.alias("row"), F.col(doc_id).alias("place"), F.posexplode(F.split(text, "\n")).alias("line", "_text"))
    words = F.length("_text") - F.length(F.replace("_text", F.lit(" "), F.lit(""))) + 1
    lines = exploded.select("row", "place", "line", words.alias("words"), F.xxhash64("_text").alias("h1"), F.hash("_text").alias("h2"))
    copies = repeated_runs(stage(lines, "lines"), min_words)

    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.coalesce(F.col("start") > F.max("end").over(before) + 1, F.lit(True)).cast("int")
    stretches = copies.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(until))
    stretches = stretches.groupBy("row", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    removed = stretches.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    removed = stage(removed.withColumnRenamed("row", "_row"), "line_stretches")

    # What is removed grows with the documents, so it is never broadcast.
    marked = documents.drop("removed").withColumn("_row", key).join(removed.hint("merge"), "_row", "left").drop("_row")
    split = marked.withColumn("_lines", F.when(F.col("removed").isNotNull(), F.split(text, "\n")))
    ends = F.concat(F.array(F.lit(-1)), F.col("removed.end"))
    starts = F.concat(F.col("removed.start"), F.array(F.size("_lines")))
    kept = F.flatten(F.zip_with(ends, starts, lambda a, b: F.slice("_lines", a + 2, b - a - 1)))
    cleaned = F.when(F.col("removed").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return split.withColumns({text: cleaned, "removed": F.coalesce("removed", nothing)}).drop("_lines")
