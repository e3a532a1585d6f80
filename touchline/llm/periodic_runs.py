"""Periodic runs: stretches of words that repeat one another at least three times in a row.

A run is a longest stretch of consecutive words in which words one period apart are the same. It is found by seeds
that are extended along one lag (a diagonal of the text against itself):

* Seeds: in a run of period q the text agrees with itself, q words later, over at least 16 words, and over at least
  2 q. So grams of 16 words are indexed for periods up to 16, grams of 32 words for periods up to 32, and so on.
  As such a gram is as long as the period or longer, its next occurrence in the run lies exactly one
  period on, so the pairs of neighbouring occurrences are enough.
* Each seed is extended word by word both ways. A table holds, for each lag, how far its last run reached;
  seeds before that are part of the same run and are left out.

The texts of a batch are indexed together, with a word of its own between any two, which no gram can
repeat. Rules for odd rows: a null text counts as empty; it has no runs and its collapsed text is
empty; repeated rows give repeated results; very long texts are taken whole; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The text agrees with itself over LEAST_WORDS - q words or (LEAST_PERIODS - 1) q, which is 16 at least.
SEED_WORDS = 16
#: Words that are indexed together. A longer text makes a batch of its own.
_BATCH_WORDS = 1 << 19

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The same number for equal pairs, another one for different ones."""
    return pd.factorize(first * (int(second.max()) + 1) + second)[0]


def _next_occurrences(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose gram occurs again, in order, and where it does next."""
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    here, there = order[again], order[again + 1]
    back = np.argsort(here)
    return here[back], there[back]


def _agreeing(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal those ``lag`` later."""
    count, size = 0, 64
    while True:
        if step > 0:
            a, b = words[at + count:at + count + size], words[at + count + lag:at + count + lag + size]
            a = a[:len(b)]
        else:
            low = max(0, at - count - size + 1)
            a, b = words[low:at - count + 1][::-1], words[low + lag:at - count + 1 + lag][::-1]
        if not len(b):
            return count
        differ = a != b
        if differ.any():
            return count + int(differ.argmax())
        count, size = count + len(b), 2 * size


def find_runs(words: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``.

    ``words`` holds a number for each word of one or more texts, ``text`` the number of its text. A separator
    that occurs only once follows each text. ``longest`` is the length of the longest one.
    """
    grams, size = words, 1
    where = np.arange(len(words))
    while size < SEED_WORDS and len(grams) > size:
        grams, size = _names(grams[:-size], grams[size:]), 2 * size
    least_lag = 1
    while size >= SEED_WORDS and len(grams) and longest >= LEAST_PERIODS * least_lag:
        here, there = _next_occurrences(grams)
        lags = where[there] - where[here]
        covered: dict[int, int] = {}
        seeds = (lags >= least_lag) & (lags <= size)
        for at, lag in zip(where[here[seeds]].tolist(), lags[seeds].tolist()):
            if at < covered.get(lag, 0):
                continue
            left, right = _agreeing(words, at - 1, lag, -1) if at else 0, _agreeing(words, at, lag, 1)
            covered[lag] = at + right
            length = left + right + lag
            if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                yield at - left, length, lag
        # Longer periods need a gram that occurs twice in one text; the other texts are done.
        repeats = np.unique(text[where[here]][text[where[here]] == text[where[there]]])
        going_on = np.isin(text[where[:len(grams)]], repeats)
        grams, where = grams[going_on], where[:len(grams)][going_on]
        least_lag = size + 1
        if len(grams) <= size:
            return
        grams, size = _names(grams[:-size], grams[size:]), 2 * size


def _runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start, then period."""
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(t) + 1 for t in texts])
    first = np.cumsum(lengths) - lengths
    words = np.full(int(lengths.sum()), -1, dtype=np.int64)
    for start, text in zip(first.tolist(), texts):
        words[start:start + len(text)] = [numbers.setdefault(w, len(numbers)) for w in text]
    between = words < 0
    words[between] = len(numbers) + np.arange(int(between.sum()))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    number = np.repeat(np.arange(len(texts)), lengths)
    for start, length, period in find_runs(words, number, int(lengths.max()) - 1):
        text = int(number[start])
        found[text].append((start - int(first[text]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode("utf-8")


def _batches(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of all texts, a bounded number at a time."""
    batch, size = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        if batch and size + len(words) > _BATCH_WORDS:
            yield batch
            batch, size = [], 0
        batch.append(words)
        size += len(words) + 1
    if batch:
        yield batch


def collapse_runs(documents: DataFrame, key: str) -> DataFrame:
    """``doc``, its ``runs`` and its text ``collapsed``: of each run only the first period stays, and one
    space stands between words."""
    kind = dict(documents.dtypes)[key]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in _batches(batch["text"].tolist()):
                runs = _runs_of_texts(texts)
                yield pd.DataFrame({
                    "doc": batch["doc"].iloc[done:done + len(texts)].to_numpy(),
                    "runs": [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs],
                    "collapsed": [_collapse(t, found) for t, found in zip(texts, runs)]})
                done += len(texts)

    return documents.select(F.col(key).alias("doc"), "text").mapInPandas(
        read, f"doc {kind}, runs array<{RUN}>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the most periods, of equal ones the first; null without runs."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast(RUN), better)
