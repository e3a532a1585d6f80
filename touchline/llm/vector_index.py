"""Nearest neighbours by cosine through an inverted multi-index.

Unit vectors are cut in two halves and each half is quantised on its own, so ``k``
centroids a half make ``k * k`` cells. A query visits the cells in the order of their summed
distance, taken from a heap, until they hold the wanted share of all vectors. The entries
of those cells are then ranked by their exact cosine.

Entries and queries meet in blocks of bounded size, so a cell with very many vectors is
searched by several tasks. Rules for odd rows: vectors that are null, zero, of a length
other than the most common one, or hold null or non-finite components take no part; a query
never finds its own id; equal cosines go to the smaller id; with fewer than ``k`` candidates
all of them are returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.store import materialise, sample_below


@dataclass(frozen=True)
class Codebook:
    """Centroids of the first and of the second half."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each vector's halves to the centroids."""
        half = self.first.shape[1]
        return _squared(unit[:, :half], self.first), _squared(unit[:, half:], self.second)


def _squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _squared(points, centroids).argmin(axis=1)
        for j in np.unique(nearest):
            centroids[j] = points[nearest == j].mean(axis=0)
    return centroids


def _matrix(column: pd.Series) -> np.ndarray:
    """Vectors stored as bytes, one in each row."""
    return np.frombuffer(b"".join(column), dtype="<f8").reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (little-endian doubles) of the rows that can be searched."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = (df.select(F.col(key).cast("long").alias("id"), values.alias("values"))
            .where(F.col("id").isNotNull() & finite & F.exists("values", lambda x: x != 0)))
    usual = (good.groupBy(F.size("values").alias("size")).agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), "size").first())
    good = good.where(F.size("values") == (usual["size"] if usual else 0))

    def to_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "vector": [np.asarray(v, "<f8").tobytes() for v in batch["values"]]})

    return good.mapInPandas(to_bytes, "id long, vector binary")


def fit(vectors: DataFrame, centroids: int = 32, sample_rows: int = 20_000, seed: int = 0) -> Codebook:
    """Centroids from about ``sample_rows`` vectors at most, chosen by a hash of their id."""
    drawn = F.shiftrightunsigned(F.xxhash64("id"), 1) <= F.lit(sample_below(sample_rows, vectors.count()))
    sample = vectors.where(drawn).toPandas()
    if sample.empty:
        return Codebook(np.zeros((1, 0)), np.zeros((1, 0)))
    unit = _unit(_matrix(sample.sort_values("id")["vector"]))
    rng, half = np.random.default_rng(seed), unit.shape[1] // 2
    return Codebook(_k_means(unit[:, :half], centroids, rng), _k_means(unit[:, half:], centroids, rng))


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids in the order of their summed distance, from a heap that holds one
    pair for each first centroid reached so far."""
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[by_first].tolist(), second[by_second].tolist()
    heap = [(a[0] + b[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(by_first[i]), int(by_second[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))


def nearest_in_block(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best entries of each query among those in the cells that it visits."""
    found: list[tuple[int, int, float]] = []
    if len(queries) and len(entries):
        entries = entries.sort_values("id")
        ids, cells, vectors = entries["id"].to_numpy(), entries["cell"].to_numpy(), _matrix(entries["vector"])
        lengths = np.sqrt((vectors**2).sum(axis=1))
        unit = _unit(vectors)
        for at in range(0, len(queries), 512):
            part = queries.iloc[at:at + 512]
            wanted = _matrix(part["vector"])
            for near, q, query, visited in zip(_unit(wanted) @ unit.T, wanted, part["id"], part["cells"]):
                near[~np.isin(cells, visited) | (ids == query)] = -np.inf
                best = np.partition(near, -min(k, len(near)))[-min(k, len(near))]
                # All that could be among the best, now by the exact measure and in id order.
                close = np.flatnonzero((near >= best - 1e-9) & (near > -np.inf))
                exact = (vectors[close] * q).sum(axis=1) / (lengths[close] * np.sqrt((q**2).sum()))
                for i in np.argsort(-exact, kind="stable")[:k]:
                    found.append((query, ids[close[i]], exact[i]))
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def search(vectors: DataFrame, queries: DataFrame, codebook: Codebook, k: int = 5, visited_share: float = 0.7,
           entry_rows: int = 32_768, query_rows: int = 8_192) -> DataFrame:
    """For each of ``queries`` its ``k`` nearest of ``vectors``: ``query_id``, ``rank``,
    ``vec_id`` and ``score``.

    Both inputs come from :func:`usable_vectors`. ``visited_share`` is the share of all
    vectors that the visited cells must hold. ``entry_rows`` and ``query_rows`` are the mean
    sizes of the blocks that meet in one task.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(codebook)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, second = shared.value.distances(_unit(_matrix(batch["vector"]))) if len(batch) else ([], [])
            yield batch.assign(shelf=np.argmin(first, axis=1), cell=np.argmin(second, axis=1))

    placed = materialise(vectors.mapInPandas(place, "id long, vector binary, shelf int, cell int"), "vector-index")
    # At most one row for each pair of centroids.
    sizes = np.zeros((len(codebook.first), len(codebook.second)), dtype=np.int64)
    for row in placed.groupBy("shelf", "cell").agg(F.count("*").alias("n")).collect():
        sizes[row["shelf"], row["cell"]] = row["n"]
    enough = max(int(np.ceil(visited_share * sizes.sum())), k + 1)
    entry_blocks = np.maximum(1, -(-sizes.sum(axis=1) // entry_rows)).tolist()
    query_blocks = max(1, -(-queries.count() // query_rows))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            first, second = shared.value.distances(_unit(_matrix(batch["vector"]))) if len(batch) else ([], [])
            for query, vector, a, b in zip(batch["id"], batch["vector"], first, second):
                shelves: dict[int, list[int]] = {}
                held = 0
                for i, j in cells_by_distance(a, b):
                    if sizes[i, j]:
                        shelves.setdefault(i, []).append(j)
                        held += sizes[i, j]
                    if held >= enough:
                        break
                rows += [(query, vector, shelf, cells, block)
                         for shelf, cells in shelves.items() for block in range(entry_blocks[shelf])]
            yield pd.DataFrame(rows, columns=["id", "vector", "shelf", "cells", "entry_block"])

    def block_of(blocks: F.Column | int, salt: str) -> F.Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(blocks) if isinstance(blocks, int) else blocks).cast("int")

    blocks_of_shelf = F.get(F.array(*map(F.lit, entry_blocks)), F.col("shelf"))
    entries = (placed.withColumn("entry_block", block_of(blocks_of_shelf, "entry"))
               .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    visits = (queries.mapInPandas(visit, "id long, vector binary, shelf int, cells array<int>, entry_block int")
              .withColumn("query_block", block_of(query_blocks, "query")))
    block = ["shelf", "entry_block", "query_block"]
    found = (visits.groupBy(*block).cogroup(entries.groupBy(*block))
             .applyInPandas(lambda q, e: nearest_in_block(q, e, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
