"""Uniform random shuffle of a table into shards of exact size.

The rows of every input partition are counted, and a hypergeometric communication matrix
says how many rows each partition sends to each shard, so that shard sizes come out exact
and every arrangement is equally likely. Rows are permuted inside their partition, sent to
the shards that the matrix gives them, and permuted again there. Row numbers alone go through
these steps; the rows themselves, which may be long, are moved once, to meet their places.

The second permutation works on random blocks of a shard, each small enough for one task,
so shards may be far larger than an executor. Rules for odd rows: keys may be null or repeated and rows may be
equal; each row gets its own slot. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.store import materialise


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken from ``good`` and ``bad`` ones without putting any back,
    are good. The counts may be of any size.

    The chance of each result follows from that of its neighbour. Results further from the
    likeliest one than twelve standard deviations and 60 are left out: all together, they are less
    likely than the rounding of a double.
    """
    total = good + bad
    lowest, highest = max(0, drawn - bad), min(drawn, good)
    if lowest == highest:
        return lowest
    likeliest = (drawn + 1) * (good + 1) // (total + 2)
    deviation = (drawn * (good / total) * (bad / total) * ((total - drawn) / max(total - 1, 1))) ** 0.5
    reach = int(12 * deviation) + 60
    results = np.arange(max(lowest, likeliest - reach), min(highest, likeliest + reach) + 1)
    k = results[:-1].astype(np.float64)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    chance = np.append(0.0, np.cumsum(steps))
    chance = np.cumsum(np.exp(chance - chance.max()))
    return int(results[np.searchsorted(chance, rng.random() * chance[-1], side="right")])


def communication_matrix(sent: list[int], received: list[int], seed: int) -> np.ndarray:
    """Random matrix with row sums ``sent`` and column sums ``received``.

    Each row is a draw without replacement from what the columns still take.
    """
    rng = np.random.default_rng(seed)
    left = list(received)
    matrix = np.zeros((len(sent), len(received)), dtype=np.int64)
    for i, n in enumerate(sent):
        others = sum(left)
        for j, room in enumerate(left):
            others -= room
            matrix[i, j] = draw_hypergeometric(rng, room, others, n)
            n -= int(matrix[i, j])
            left[j] -= int(matrix[i, j])
    return matrix


def even_sizes(total: int, parts: int) -> list[int]:
    """``total`` in ``parts`` whole numbers that differ by one at most."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, block_rows: int = 100_000) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in its shard).

    Shard sizes differ by one row at most. ``block_rows`` is the mean number of rows in a
    block of a shard. Columns of ``df`` named shard or slot are replaced; other columns pass through.
    """
    spark = df.sparkSession
    rows = materialise(
        df.drop("shard", "slot").withColumns({
            "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "shuffle")
    counts = {r["_part"]: r["n"] for r in rows.groupBy("_part").agg(F.count("*").alias("n")).collect()}
    parts = sorted(counts)
    total = sum(counts.values())
    matrix = communication_matrix([counts[p] for p in parts], even_sizes(total, shards), seed)
    ends = np.cumsum(matrix, axis=1)
    # One small row for each partition: where its permuted rows are cut into shards.
    cuts = spark.createDataFrame([(p, [int(x) for x in ends[i]]) for i, p in enumerate(parts)],
                                 "_part int, _ends array<bigint>")

    def draw(step: str) -> F.Column:
        return F.xxhash64(F.lit(seed), F.lit(step), "_row")

    local = Window.partitionBy("_part").orderBy(draw("send"), "_row")
    sent = (rows.select("_part", "_row").withColumn("_rank", F.row_number().over(local))
            .join(F.broadcast(cuts), "_part")
            .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
            .drop("_ends", "_rank", "_part"))

    # The second permutation: random blocks in a fixed order, random order in each block.
    blocks = max(1, -(-total // (shards * block_rows)))
    dealt = sent.withColumn("_block", F.pmod(draw("block"), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
              .select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("shard", "_block").orderBy(draw("receive"), "_row")
    places = (dealt.withColumn("_at", F.row_number().over(inside))
              .join(starts, ["shard", "_block"])
              .select("_row", "shard", (F.col("_start") + F.col("_at") - 1).cast("long").alias("slot")))
    return rows.drop("_part").join(places, "_row").drop("_row")
