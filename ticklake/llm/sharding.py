"""Deal documents to shards of equal size that keep linked documents together."""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.numbering import number_rows
from ticklake.session import stage


def _cycle(moves: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """Moves that lead from a shard back to it, or none."""
    onward: dict[int, list[int]] = {}
    for (a, b), n in moves.items():
        if n:
            onward.setdefault(a, []).append(b)
    # Shards from which every move leads to a dead end are on no cycle.
    while ends := [a for a, to in onward.items() if not any(b in onward for b in to)]:
        for a in ends:
            del onward[a]
    path = list(onward)[:1]
    while path:
        following = next(b for b in onward[path[-1]] if b in onward)
        if following in path:
            path = path[path.index(following) :]
            return list(zip(path, path[1:] + path[:1]))
        path.append(following)
    return []


def _quotas(wishes: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many documents may move between each two shards.

    Opposite moves and longer cycles need no room. The others take what room there is, also the
    places that leaving documents free, until every wish left over is for a full shard.
    """
    left, room = dict(wishes), list(room)
    for a, b in wishes:
        if a < b and (b, a) in wishes:
            swaps = min(wishes[a, b], wishes[b, a])
            left[a, b], left[b, a] = left[a, b] - swaps, left[b, a] - swaps
    while cycle := _cycle(left):
        least = min(left[move] for move in cycle)
        for move in cycle:
            left[move] -= least
    while going := [(a, b) for (a, b), n in left.items() if n and room[b]]:
        for a, b in going:
            n = min(left[a, b], room[b])
            left[a, b], room[a], room[b] = left[a, b] - n, room[a] + n, room[b] - n
    return {move: n - left[move] for move, n in wishes.items() if n > left[move]}


def shard_documents(documents: DataFrame, group: str, shards: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot``: shards' row counts are at most one apart.

    Rows with equal ``group`` are linked. Linked rows start evenly spread. By balanced label
    propagation they then move, round by round, to the shard that holds most of their neighbours,
    within quotas that exceed no shard's capacity; a group larger than a shard fills several. Among
    shards that hold equally many, a hash that is new each round decides, so that about as many rows
    wish to move one way as the other and can swap. Every other round full shards are targets too.
    This ends when two rounds in a row grant no move, and it does end, as each move leaves groups less
    spread. Rows without links fill what is left. ``slot`` numbers a shard's rows from 0 without gaps.

    ``documents`` should be narrow: its rows are rewritten each round. A null group is linked to
    nothing; repeated rows are rows of their own. Columns named shard or slot are replaced.
    """
    columns = [c for c in documents.columns if c not in ("shard", "slot")]
    base = stage(documents.select(*columns), "shard_rows")
    sizes = stage(base.where(F.col(group).isNotNull()).groupBy(group).agg(F.count("*").alias("_linked")).where("_linked > 1"), "shard_groups")
    marked = stage(base.join(sizes, group, "left").select(*columns, F.col("_linked").isNotNull().alias("_linked")), "shard_rows")
    counts = {row["_linked"]: row["count"] for row in marked.groupBy("_linked").count().collect()}
    linked, free = counts.get(True, 0), counts.get(False, 0)
    total = linked + free
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]

    moved = number_rows(marked.where("_linked"), [], columns, "_number", linked)
    moved = stage(moved.withColumn("shard", (F.col("_number") % shards).cast("int")).drop("_number"), "shard_moves")
    load = [linked // shards + (shard < linked % shards) for shard in range(shards)]
    idle = 0
    for number in count():
        if not linked or idle == 2:
            break
        open_shards = [shard for shard in range(shards) if number % 2 or load[shard] < capacity[shard]] or list(range(shards))
        held = stage(moved.groupBy(group, "shard").agg(F.count("*").alias("_held")), "shard_held")
        rank = F.struct("_held", F.xxhash64(group, "shard", F.lit(number)).alias("_tie"), "shard")
        target = held.where(F.col("shard").isin(open_shards)).groupBy(group).agg(F.max(rank).alias("_best"))
        moves = held.join(target, group).where(rank < F.col("_best")).select(group, "shard", F.col("_best.shard").alias("_to"), "_held")
        moves = stage(moves, "shard_wishes")
        wishes = {(r["shard"], r["_to"]): r["n"] for r in moves.groupBy("shard", "_to").agg(F.sum("_held").alias("n")).collect()}
        quotas = _quotas(wishes, [most - n for most, n in zip(capacity, load)])
        idle = 0 if quotas else idle + 1
        if not quotas:
            continue
        asked = stage(moved.join(moves.drop("_held"), [group, "shard"], "left"), "shard_asked")
        going = number_rows(asked.where("_to IS NOT NULL"), ["shard", "_to"], columns, "_number", sum(wishes.values()))
        allowed = F.create_map(*(F.lit(x) for (a, b), n in quotas.items() for x in (a * shards + b, n)))
        may = F.col("_number") < F.coalesce(F.try_element_at(allowed, F.col("shard") * shards + F.col("_to")), F.lit(0))
        going = going.withColumn("shard", F.when(may, F.col("_to")).otherwise(F.col("shard"))).drop("_number")
        moved = stage(asked.where("_to IS NULL").unionByName(going).drop("_to"), "shard_moves")
        for (a, b), n in quotas.items():
            load[a], load[b] = load[a] - n, load[b] + n

    ends = list(accumulate(most - n for most, n in zip(capacity, load)))
    filled = number_rows(marked.where("NOT _linked"), [], columns, "_number", free)
    place = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("_number")))
    filled = filled.withColumn("shard", place.cast("int")).drop("_number")
    placed = stage(moved.unionByName(filled).drop("_linked"), "shard_placed")
    return number_rows(placed, ["shard"], columns, "slot", total)
