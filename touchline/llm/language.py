"""Language identification by known words, backing off to character n-grams.

A word seen in training counts with its log frequency in each language. An unseen word
falls back to its character n-grams, longest first: the first length of which any n-gram
is known decides, with the mean log frequency of the known ones. A text's language is the
one with the largest sum over its words.

Words are runs of letters in lower case. Rules for odd rows: a text that is null or has no
letter is ``und`` with score 0; equal scores go to the alphabetically first language; rows
without text or language teach nothing, and without any training row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_GRAM = 5
#: A language is learned from this many rows at least, if it has them.
LEAST_ROWS = 20


@dataclass(frozen=True)
class Model:
    """Log frequency of each known word and n-gram in each language."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def _grams(word: str, length: int) -> list[str]:
    padded = f"<{word}>"
    return [padded[i:i + length] for i in range(len(padded) - length + 1)]


def _log_frequencies(counts: pd.DataFrame, languages: list[str]) -> dict[str, np.ndarray]:
    """Add-half smoothed log relative frequencies from rows (item, one count per language)."""
    table = counts[languages].to_numpy(dtype=np.float64)
    logs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * (len(table) + 1)))
    return dict(zip(counts["item"], logs))


def fit(labelled: DataFrame, key: str, sample_rows: int = 20_000, known_words: int = 50_000,
        known_grams: int = 50_000) -> Model:
    """Learn from ``labelled`` (``key``, ``text``, ``lang``).

    Every language is learned, each from an equal part of about ``sample_rows`` rows or from
    all its rows if it has fewer, chosen by a hash of ``key``. The ``known_words`` words and
    ``known_grams`` n-grams with the largest share of any language make the model, which is
    sent to every task.
    """
    rows = labelled.select(key, "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], {}, {})
    each = max(1.0, sample_rows / len(languages))
    # Languages with few rows are taken whole, so that none is missed by chance.
    large = {name: each / n for name, n in sizes.items() if n > max(each, LEAST_ROWS)}
    share = F.lit(1.0)
    if large:
        shares = F.create_map(*[F.lit(x) for name, part in large.items() for x in (name, max(part, LEAST_ROWS / sizes[name]))])
        share = F.coalesce(F.try_element_at(shares, F.col("lang")), share)
    sample = rows.where(F.pmod(F.xxhash64(key), F.lit(2**40)) < share * F.lit(2.0**40))

    def per_language(items: DataFrame, most: int) -> pd.DataFrame:
        sums = [F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)) for name in languages]
        totals = {r["lang"]: r["n"] for r in items.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        # By share, not by number: else a language with little text would keep no items.
        shares = F.array(*[n / F.lit(float(totals.get(name, 1))) for n, name in zip(sums, languages)])
        return (items.groupBy("item")
                .agg(F.array_max(shares).alias("_share"), *[n.alias(name) for n, name in zip(sums, languages)])
                .orderBy(F.desc("_share"), "item").limit(most).drop("_share").toPandas())

    letters = F.explode(F.split(F.lower("text"), r"[^\p{L}]+"))
    words = (sample.select("lang", letters.alias("item")).where("item != ''")
             .groupBy("lang", "item").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit("<"), F.col("item"), F.lit(">"))
    positions = F.explode(F.sequence(F.lit(1), F.length("item") + 2))
    lengths = F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM)))
    grams = (words.select("lang", "n", padded.alias("word"), positions.alias("at"))
             .select("lang", "n", "word", "at", lengths.alias("size"))
             .where("at + size - 1 <= length(word)")
             .select("lang", "n", F.col("word").substr(F.col("at"), F.col("size")).alias("item")))
    return Model(languages, _log_frequencies(per_language(words, known_words), languages),
                 _log_frequencies(per_language(grams, known_grams), languages))


class Scorer:
    """Adds up word scores, remembering each word's scores once it has been looked up."""

    def __init__(self, model: Model, kept_words: int = 300_000):
        import regex

        self._letters = regex.compile(r"\p{L}+").findall
        self._model = model
        self._kept_words = kept_words
        self._reset()

    def _reset(self) -> None:
        self._place: dict[str, int] = {}
        self._table = np.zeros((1024, max(1, len(self._model.languages))))

    def word(self, word: str) -> np.ndarray:
        known = self._model.words.get(word)
        if known is not None:
            return known
        for length in range(LONGEST_GRAM, 0, -1):
            found = [self._model.grams[g] for g in _grams(word, length) if g in self._model.grams]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self._model.languages))

    def text(self, text: str | None) -> tuple[str, float]:
        """Language of a text and its share of the probability, 0 to 1."""
        words = self._letters((text or "").lower())
        if not words or not self._model.languages:
            return UNDETERMINED, 0.0
        if len(self._place) > self._kept_words:
            self._reset()
        place = self._place
        for word in set(words).difference(place):
            if len(place) == len(self._table):
                self._table = np.concatenate([self._table, np.zeros_like(self._table)])
            self._table[len(place)] = self.word(word)
            place[word] = len(place)
        at = np.fromiter(map(place.__getitem__, words), dtype=np.int64, count=len(words))
        total = self._table[at].sum(axis=0)
        best = int(np.argmax(total))
        return self._model.languages[best], float(1.0 / np.exp(total - total[best]).sum())


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame([scorer.text(t) for t in texts], columns=["lang_pred", "score"])

    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col("text"))
    return (documents.drop("lang_pred", "score").withColumn("_found", found)
            .select("*", "_found.lang_pred", "_found.score").drop("_found"))
