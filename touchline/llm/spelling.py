"""Spelling variants: each rare word with the frequent word it is one letter away from.

All pairs of words that differ by one inserted, deleted or replaced letter are found with an index of grams
of variable length:

* Gram dictionary: pairs of letters that more than one word in a thousand has are pruned from the dictionary and
  replaced by the grams of three letters that start with them. At most some thousand pairs can be that frequent,
  so every task gets the list of them.
* Each word is cut into the grams that start at its letters, its two ends included.
* An edit at one place affects only the grams that reach over it. For every place of a word, the
  unaffected grams are known, and a word that differs there has exactly the same ones.
* So the inverted lists of all unaffected grams are merged at once, by a join on a hash of the whole set. Frequent
  grams never make long lists this way. What meets is verified.

Words are the longest runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. Rules for odd rows:
null and empty texts have no words; repeated rows count as often as they occur; very long texts are read whole;
ties for the most frequent neighbour go to the word that comes first; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import materialise

LETTERS = "A-Za-zÀ-ÿ"
#: Words that are shorter or rarer are left out.
MIN_LETTERS, MIN_COUNT = 7, 2
#: A gram that more than one word in so many has is replaced by longer ones.
FREQUENT_ONE_IN = 1000
SHORT_GRAM, LONG_GRAM = 2, 3
#: How much more frequent the right spelling must be.
FORM_RATIO = 10
_MASK = (1 << 64) - 1
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all texts."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{min_letters},}})"), F.lit(1))
    raw = documents.select(F.explode(runs).alias("raw")).groupBy("raw").agg(F.count("*").alias("n"))
    return (raw.groupBy(F.translate("raw", _CAPITALS, _CAPITALS.lower()).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """Short grams that more than one word in ``FREQUENT_ONE_IN`` has. With words of up to L letters these are
    at most ``FREQUENT_ONE_IN`` times L + 1, whatever the number of words."""
    bounded = F.concat(F.lit("^"), "word", F.lit("$"))
    starts = F.sequence(F.lit(1), F.length(bounded) - SHORT_GRAM + 1)
    grams = F.array_distinct(F.transform(starts, lambda i: F.substring(bounded, i, F.lit(SHORT_GRAM))))
    least = words.count() / FREQUENT_ONE_IN
    rows = (words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
            .where(F.col("n") > least).select("gram").collect())
    return frozenset(r.gram for r in rows)


def unaffected_grams(word: str, frequent: frozenset[str]) -> list[int]:
    """One signed 64-bit hash for each place where one edit can turn ``word`` into another: of the grams that
    end before the place or start after it.

    The places are the gaps between letters, for an inserted letter, and the letters. A word with one letter more
    has the same hash at that letter as the shorter one at the gap.
    """
    from xxhash import xxh64_intdigest

    bounded = f"^{word}$"
    size = len(bounded)
    before, after = [0] * (size + 1), [0] * (size + 1)
    for start in range(size):
        end = start + SHORT_GRAM
        if bounded[start:end] in frequent:
            end = start + LONG_GRAM
        end = min(end, size)
        gram = bounded[start:end].encode()
        # Grams count by their distance from the start of the word before the place, from its end after it.
        before[end] += xxh64_intdigest(gram, start)
        after[start] = xxh64_intdigest(gram, size + 1_000_000 - start)
    for i in range(1, size + 1):
        before[i] += before[i - 1]
    for i in range(size - 1, -1, -1):
        after[i] += after[i + 1]
    places = [(i, i) for i in range(1, size)] + [(i, i + 1) for i in range(1, size - 1)]
    hashes = [xxh64_intdigest(b"%d %d %d %d" % (i, size - j, before[i] & _MASK, after[j] & _MASK)) for i, j in places]
    return [h - (1 << 64) if h >> 63 else h for h in hashes]


def neighbours(words: DataFrame) -> DataFrame:
    """Both directions of every pair of ``words`` that are one edit apart: ``word``, ``near``."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [unaffected_grams(w, frequent.value) for w in batch["word"]]
            yield pd.DataFrame({"word": batch["word"].repeat([len(k) for k in keys]).to_numpy(),
                                "key": [k for one in keys for k in one]})

    index = words.select("word").mapInPandas(read, "word string, key long")
    pairs = (index.join(index.withColumnRenamed("word", "near"), "key")
             .where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "near").distinct())
    return pairs.unionAll(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, where up to ``steps`` forms in a row lead. Each round doubles the way gone."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialise(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every word with its count ``n``, the number of words one edit away, and its right spelling.

    ``form`` is the most frequent neighbour if it occurs at least ``FORM_RATIO`` times as often as the word, and
    ``root`` the word that forms lead to in the end.
    """
    words = materialise(count_words(documents, min_letters, min_count), "words")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # Of equally frequent neighbours the first in code-point order wins: the smallest after negating the count.
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    known = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.col1") >= FORM_RATIO * F.col("n"), F.struct(
            F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))).alias("right"))
    known = materialise(known.select("word", "n", "n_near", "right.form", "right.form_n"), "word-forms")
    # Every form is FORM_RATIO times as frequent as the one before, so few can follow each other.
    most, steps = known.agg(F.max("n")).first()[0] or 1, 0
    while FORM_RATIO ** (steps + 1) * min_count <= most:
        steps += 1
    roots = follow_forms(known.where("form is not null"), steps)
    return known.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
