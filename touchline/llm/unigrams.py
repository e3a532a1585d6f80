"""Add-one unigram probabilities of whole texts, with exact counts of every training word.

Few words make up most of a text. They are counted first, and their counts are sent to every
task; the many rare words are summed by a shuffle on the word, where no word has many rows.

Words are runs of anything but white space, with A-Z in lower case; the end of a text counts
as one more word. Rules for odd rows: a null text has only its end; repeated rows are all kept
and counted; without training texts every word has a count of 0; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.store import materialise

#: Words whose counts are sent to every task, at most.
COMMON_WORDS = 500_000


def word_hashes(text: str | None) -> np.ndarray:
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)


def _counted(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    hashes = [word_hashes(t) for t in texts]
    return np.unique(np.concatenate(hashes), return_counts=True) if hashes else (np.zeros(0, np.int64),) * 2


def common_words(training: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of frequent words of ``training`` (``text``) and their exact counts."""
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, n = _counted(batch["text"])
            yield pd.DataFrame({"word": words[n > 2], "n": n[n > 2]})

    found = (training.select("text").mapInPandas(report, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word").toPandas())
    common = np.sort(found["word"].to_numpy(dtype=np.int64))
    shared = training.sparkSession.sparkContext.broadcast(common)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            words, n = _counted(batch["text"])
            at, known = _find(words, shared.value)
            total[at[known]] += n[known]
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"word": seen, "n": total[seen]})

    rows = training.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(common), dtype=np.int64)
    counts[rows["word"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return common, counts


def _find(words: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in the sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=bool)
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return at, table[at] == words


def unigram_scores(documents: DataFrame, key: str, trains: str) -> DataFrame:
    """For each row its ``doc`` (the key), ``text_hash`` (XXH64 of the text), ``n_tokens``,
    ``n_known`` (seen in training), ``train_tokens`` and ``base_score``, the sum of
    log10((count + 1) / (N + V + 1)).

    The boolean column ``trains`` marks the training texts.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("doc"),
        F.xxhash64("text").alias("text_hash"), F.col(trains).alias("trains"), "text")
    common, counts = common_words(rows.where("trains"))
    shared = documents.sparkSession.sparkContext.broadcast((common, counts))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each rare word of a text, and one with the sums of all others."""
        table, count = shared.value
        logs = np.log10(count + 1.0)
        for batch in batches:
            words, rows_of, times, sums = [], [], [], []
            for row, text in zip(batch["row"], batch["text"]):
                hashes = word_hashes(text)
                at, known = _find(hashes, table)
                rare, n = np.unique(hashes[~known], return_counts=True)
                at = at[known]
                words += [rare, [row]]
                times += [n, [0]]
                rows_of.append(len(rare) + 1)
                sums.append((len(hashes) + 1, int((count[at] > 0).sum()), float(logs[at].sum())))
            if not sums:
                continue
            last = np.cumsum(rows_of) - 1
            out = pd.DataFrame({"word": np.concatenate(words), "row": np.repeat(batch["row"].to_numpy(), rows_of),
                                "n": np.concatenate(times), "trains": np.repeat(batch["trains"].to_numpy(), rows_of)})
            tokens, known_words, log = zip(*sums)
            once = {"tokens": np.array(tokens), "known": np.array(known_words), "log": np.array(log),
                    "doc": batch["doc"].to_numpy(), "text_hash": batch["text_hash"].to_numpy()}
            for name, values in once.items():
                column = np.zeros(len(out), dtype=values.dtype)
                column[last] = values
                out[name] = column
            yield out

    same = Window.partitionBy("word")
    learned = F.col("trains") & (F.col("n") > 0)
    counted = (rows.mapInPandas(read, "word long, row long, n int, trains boolean, tokens long, known long, log double, "
                                      "doc long, text_hash long")
               .withColumn("count", F.coalesce(F.sum(F.when(learned, F.col("n"))).over(same), F.lit(0)))
               # Each word adds one to the vocabulary, in equal parts from its training texts.
               .withColumn("texts", F.count(F.when(learned, 1)).over(same)))
    sums = materialise(counted.groupBy("row").agg(
        # The row without words of its own, which has the sums, has these too.
        F.max(F.when(F.col("tokens") > 0, F.col("doc"))).alias("doc"), F.sum("text_hash").alias("text_hash"),
        F.sum("tokens").alias("n_tokens"), F.bool_or("trains").alias("trains"),
        (F.sum("known") + F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0))).alias("known"),
        (F.sum("log") + F.sum(F.col("n") * F.log10(F.col("count") + 1))).alias("log"),
        F.sum(F.when(learned, 1 / F.col("texts")).otherwise(0.0)).alias("new_words")), "word-sums")
    ends, tokens, rare_words = sums.agg(
        F.count_if("trains"), F.coalesce(F.sum(F.when(F.col("trains"), F.col("n_tokens"))), F.lit(0)),
        F.coalesce(F.sum("new_words"), F.lit(0.0))).first()
    vocabulary = int((counts > 0).sum()) + round(rare_words) + (ends > 0)
    return sums.select(
        "doc", "text_hash", "n_tokens", (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(tokens + vocabulary + 1)))
        .alias("base_score"))
