"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal: every coordinate has its own learning rate,
and an L1 term keeps most weights at zero, so the model is a short list that is sent to
every task. The feature space has ``2 ** bits`` places, which bounds the model's size.

Texts are split into lower-case words; ASCII punctuation and digits separate words. A
feature is present or absent, however often it occurs. Rules for odd rows: a null or empty
text has no features and gets the model's base rate; rows with a null label are not
learned from; without any labelled row every score is 0.5.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import sample_below

_WORDS = bytes(32 if chr(i) in string.punctuation + string.digits else i for i in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def features(text: str | None, bits: int) -> np.ndarray:
    """Distinct hashed features of a text: words, pairs of neighbours, and pairs with one
    or two words between them."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_WORDS).split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    w = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    kinds = [w * _MIX]
    for gap in (1, 2, 3):
        if len(w) > gap:
            kinds.append((w[:-gap] * _MIX + w[gap:] + np.uint64(gap)) * _MIX)
    return np.unique(np.concatenate(kinds) >> np.uint64(64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Non-zero weights by feature, and the bias."""

    index: np.ndarray
    weight: np.ndarray
    bias: float
    bits: int

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << self.bits, dtype=np.float32)
        table[self.index] = self.weight
        return table


def _weights(z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    active = np.abs(z) > l1
    return np.where(active, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)


def ftrl(examples: list[tuple[np.ndarray, float]], bits: int, passes: int = 4, alpha: float = 3.0,
         beta: float = 1.0, l1: float = 6.0, l2: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias after ``passes`` over ``examples`` (features, label), in their order."""
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the bias, without L1
    rates = np.full(size + 1, l1)
    rates[size] = 0.0
    for _ in range(passes):
        for index, label in examples:
            at = np.append(index, size)
            w = _weights(z[at], n[at], alpha, beta, rates[at], l2)
            gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            squares = n[at]
            n[at] = squares + gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - np.sqrt(squares)) / alpha * w
    final = _weights(z, n, alpha, beta, rates, l2)
    return final[:size], float(final[size])


def fit(labelled: DataFrame, key: str, sample_rows: int = 20_000, bits: int = 20) -> Model:
    """Learn from ``labelled`` (``key``, ``text``, 0/1 ``label``).

    At most about ``sample_rows`` rows are used, chosen by a hash of ``key``: they pass
    through one task, as FTRL takes its examples one after another.
    """
    rows = labelled.select(key, "text", F.col("label").cast("double").alias("label")).where("label is not null")
    total = rows.count()
    order = F.shiftrightunsigned(F.xxhash64(key), 1)
    sample = rows.where(order <= F.lit(sample_below(sample_rows, total))).select(order.alias("order"), "text", "label")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t, bits).astype("<u4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"order": batch["order"], "label": batch["label"], "features": found})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The features are kept once, as they came; only references to them are sorted.
        rows = sorted(row for batch in batches for row in zip(batch["order"], batch["features"], batch["label"]))
        weights, bias = ftrl([(np.frombuffer(found, dtype="<u4"), label) for _, found, label in rows], bits)
        index = np.flatnonzero(weights)
        yield pd.DataFrame({"index": np.append(index, -1), "weight": np.append(weights[index], bias)})

    found = (sample.mapInPandas(extract, "order long, label double, features binary")
             .repartition(1).mapInPandas(learn, "index long, weight double").toPandas())
    known = found[found["index"] >= 0].sort_values("index")
    bias = found.loc[found["index"] < 0, "weight"].sum()
    return Model(known["index"].to_numpy(), known["weight"].to_numpy(), float(bias), bits)


def score(documents: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``documents`` with the probability that the text is toxic in column ``name``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        table = known.dense()
        for texts in batches:
            sums = np.fromiter((table[features(t, known.bits)].sum(dtype=np.float64) for t in texts),
                               dtype=np.float64, count=len(texts))
            yield pd.Series(1.0 / (1.0 + np.exp(-np.clip(sums + known.bias, -35, 35))))

    return documents.withColumn(name, F.pandas_udf(probabilities, "double")("text"))
