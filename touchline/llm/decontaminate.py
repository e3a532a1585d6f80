"""Find documents that contain passages of a benchmark, verbatim or reworded.

1. Benchmark items are cut into passages of at most ``PASSAGE_WORDS`` words and weighted by
   TF-IDF, with document frequencies counted over the whole corpus.
2. A randomised SVD of the passages, summed over Spark tasks, gives a latent space. One
   space serves up to ``SPACE_PASSAGES`` passages and has a dimension for each, so none is
   lost; a larger benchmark is searched space by space.
3. Overlapping windows of every document are searched for the passages: a window is near a
   passage when it holds enough of the passage's weight. What else the window holds does not
   count, so a verbatim copy is near whatever surrounds it and however large the corpus is:
   one of the two windows over it has half its weight at least.
4. Candidates are confirmed on their words: the longest common subsequence must cover nearly
   the whole passage, or most of it together with the item's answer.

Words are lower case and ASCII punctuation separates them. Rules for odd rows: null or empty
texts match nothing, nor do items of fewer than ``LEAST_WORDS`` words; equal items are all
reported; without benchmark or documents the result is empty.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
SPACE_PASSAGES = 256
LEAST_WORDS = 8
ANSWER_WORDS = 5
#: Documents are read in blocks of this many words; a window is two neighbouring blocks.
BLOCK_WORDS = 32
#: So many of the most frequent words are added up by a matrix product.
COMMON_WORDS = 256
#: The bits of a word's hash that find its place in the lookup table.
TABLE_BITS = 20
_SEPARATORS = bytes(32 if chr(i) in string.punctuation else i for i in range(256))


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").lower().encode("utf-8", "replace").translate(_SEPARATORS).split()
    return np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


@dataclass(frozen=True)
class Vocabulary:
    """The words of some passages, and where to find them by hash."""

    words: np.ndarray
    table: np.ndarray

    @staticmethod
    def of(passages: list[np.ndarray]) -> Vocabulary:
        words = np.unique(np.concatenate(passages))
        # Words that share a place in the table are told apart by searching; see ``find``.
        table = np.zeros(1 << TABLE_BITS, dtype=bool)
        table[words & np.uint32((1 << TABLE_BITS) - 1)] = True
        return Vocabulary(words, table)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, or -1."""
        found = np.full(len(hashes), -1, dtype=np.int64)
        maybe = np.flatnonzero(self.table[hashes & np.uint32((1 << TABLE_BITS) - 1)])
        at = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
        found[maybe] = np.where(self.words[at] == hashes[maybe], at, -1)
        return found


@dataclass(frozen=True)
class Passages:
    """Passages of one latent space with their items, words and answers."""

    items: list
    words: list[np.ndarray]
    answers: list[np.ndarray]


def split_items(benchmark: DataFrame, key: str, answer: str | None) -> Iterator[Passages]:
    """The benchmark's passages, a bounded number at a time."""
    columns = [F.col(key).alias("item"), "text", (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer")]
    items, words, answers = [], [], []
    for row in benchmark.select(*columns).orderBy("item", "text").toLocalIterator():
        hashes = word_hashes(row["text"])
        if len(hashes) < LEAST_WORDS:
            continue
        wanted = word_hashes(row["answer"]) if row["answer"] else hashes[-ANSWER_WORDS:]
        for part in np.array_split(hashes, -(-len(hashes) // PASSAGE_WORDS)):
            items.append(row["item"])
            words.append(part)
            answers.append(wanted if row["answer"] else part[-ANSWER_WORDS:])
            if len(items) == SPACE_PASSAGES:
                yield Passages(items, words, answers)
                items, words, answers = [], [], []
    if items:
        yield Passages(items, words, answers)


def document_frequencies(documents: DataFrame, vocabulary: Vocabulary) -> tuple[int, np.ndarray]:
    """Number of documents, and in how many of them each word of the vocabulary occurs."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        total, frequency = 0, np.zeros(len(known.words), dtype=np.int64)
        for batch in batches:
            total += len(batch)
            for text in batch["text"]:
                found = known.find(word_hashes(text))
                frequency[np.unique(found[found >= 0])] += 1
        seen = np.flatnonzero(frequency)
        yield pd.DataFrame({"word": np.append(seen, -1), "n": np.append(frequency[seen], total)})

    rows = (documents.select("text").mapInPandas(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(len(vocabulary.words), dtype=np.int64)
    known = rows[rows["word"] >= 0]
    frequency[known["word"].to_numpy()] = known["n"].to_numpy()
    return int(rows.loc[rows["word"] < 0, "n"].sum()), frequency


def inverse_frequencies(total: int, frequency: np.ndarray) -> np.ndarray:
    """Weight of each word. The most frequent ones keep a little: a passage may lie in most
    documents, and then all its words are frequent."""
    return np.maximum(np.log((total + 1) / (frequency + 1)), 0.1)


def latent_basis(passages: DataFrame, features: int, rank: int, seed: int = 0) -> np.ndarray:
    """The leading right singular vectors of sparse rows (``words array<int>``, ``weights
    array<double>``), one column each.

    Randomised SVD: tasks multiply their rows with random directions and send back one
    partial sum each; so they do again for the small problem in the subspace found.
    """
    def summed(basis: np.ndarray, shape: tuple[int, int], again: bool) -> np.ndarray:
        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(shape)
            for batch in batches:
                for words, weights in zip(batch["words"], batch["weights"]):
                    row = weights @ basis[words]
                    if again:
                        total += np.outer(row, row)
                    else:
                        total[words] += np.outer(weights, row)
            yield pd.DataFrame({"part": [total.tobytes()]})

        parts = passages.mapInPandas(multiply, "part binary").toLocalIterator()
        return sum((np.frombuffer(p["part"]).reshape(shape) for p in parts), np.zeros(shape))

    rank = min(rank, features)
    random = np.random.default_rng(seed).standard_normal((features, rank))
    subspace, _ = np.linalg.qr(summed(random, (features, rank), again=False))
    _, turn = np.linalg.eigh(summed(subspace, (rank, rank), again=True))
    return subspace @ turn[:, ::-1]


@dataclass(frozen=True)
class Searcher:
    """Latent vectors of words and passages, and the words to confirm matches with."""

    vocabulary: Vocabulary
    #: Place of each of the most frequent words, or -1; ``common_words`` has their vectors.
    common: np.ndarray
    common_words: np.ndarray
    latent_words: np.ndarray
    latent_passages: np.ndarray
    passages: Passages
    least_weight: float
    verbatim: float
    reworded: float

    def candidates(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """(passage, first word, end) of windows that are near a passage."""
        found = self.vocabulary.find(hashes)
        inside = np.flatnonzero(found >= 0)
        known, block = found[inside], inside // BLOCK_WORDS
        blocks, size = -(-len(hashes) // BLOCK_WORDS), len(self.common_words)
        # Most of a text is a few frequent words: they are counted and multiplied at once.
        common = self.common[known]
        counts = np.bincount((block * size + common)[common >= 0], minlength=blocks * size).reshape(blocks, size)
        latent = counts.astype(np.float32) @ self.common_words
        known, block = known[common < 0], block[common < 0]
        if len(known):
            first = np.flatnonzero(np.diff(block, prepend=-1))
            latent[block[first]] += np.add.reduceat(self.latent_words[known], first, axis=0)
        if blocks > 1:
            latent = latent[:-1] + latent[1:]
        return [(int(p), int(w) * BLOCK_WORDS, (int(w) + 2) * BLOCK_WORDS)
                for w, p in np.argwhere(latent @ self.latent_passages.T >= self.least_weight)]

    def matches(self, text: str | None) -> list[tuple]:
        """(item, first word of the window, share of the passage in common), the best of each item."""
        hashes = word_hashes(text)
        if not len(hashes):
            return []
        best: dict = {}
        for passage, start, end in self.candidates(hashes):
            item, words = self.passages.items[passage], self.passages.words[passage]
            around = hashes[max(0, start - len(words) // 2):end + len(words) // 2]
            share = common_subsequence(words, around) / len(words)
            if share < self.verbatim:
                answer = self.passages.answers[passage]
                if share < self.reworded or common_subsequence(answer, around) < len(answer):
                    continue
            if share > best.get(item, (0, 0.0))[1]:
                best[item] = (start, share)
        return [(item, start, share) for item, (start, share) in best.items()]


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id",
               answer: str | None = None, least_weight: float = 0.2, verbatim: float = 0.85,
               reworded: float = 0.65) -> DataFrame:
    """One row for each document and benchmark item found in it: ``key``, ``item_key``,
    ``first_word`` (where the window starts) and ``share`` (of the passage's words, in order).

    A passage counts when at least ``verbatim`` of it is there, or at least ``reworded``
    together with the whole answer: column ``answer`` if named, else the passage's last words.
    """
    spark = documents.sparkSession
    key_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((documents, key), (benchmark, item_key)))
    schema = f"`{key}` {key_type}, `{item_key}` {item_type}, first_word long, share double"
    found = []
    for passages in split_items(benchmark, item_key, answer):
        vocabulary = Vocabulary.of(passages.words)
        total, frequency = document_frequencies(documents, vocabulary)
        weights = inverse_frequencies(total, frequency)
        rows = []
        for words in passages.words:
            at, times = np.unique(vocabulary.find(words), return_counts=True)
            rows.append((at.tolist(), (times * weights[at]).tolist()))
        table = spark.createDataFrame(rows, "words array<int>, weights array<double>").coalesce(8)
        basis = latent_basis(table, len(vocabulary.words), SPACE_PASSAGES)
        latent = np.stack([np.asarray(w) @ basis[at] for at, w in rows])
        squares = np.array([np.square(w).sum() for _, w in rows])
        latent_words = (basis * weights[:, None]).astype(np.float32)
        frequent = np.argsort(-frequency, kind="stable")[:COMMON_WORDS]
        common = np.full(len(weights), -1)
        common[frequent] = np.arange(len(frequent))
        searcher = spark.sparkContext.broadcast(Searcher(
            vocabulary, common, latent_words[frequent], latent_words,
            (latent / squares[:, None]).astype(np.float32), passages, least_weight, verbatim, reworded))

        def search(batches: Iterator[pd.DataFrame], searcher=searcher) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [(doc, *hit) for doc, text in zip(batch[key], batch["text"]) for hit in searcher.value.matches(text)]
                yield pd.DataFrame(hits, columns=[key, item_key, "first_word", "share"])

        found.append(documents.select(key, "text").mapInPandas(search, schema))
    if not found:
        return spark.createDataFrame([], schema)
    # Long items have several passages, which may lie in two spaces.
    return (reduce(DataFrame.unionByName, found).groupBy(key, item_key)
            .agg(F.max_by("first_word", "share").alias("first_word"), F.max("share").alias("share")))
