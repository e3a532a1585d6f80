"""Pack tokenised documents into sequences of one length by harmonic classes.

A piece whose length lies between ``capacity / (k + 1)`` and ``capacity / k`` belongs to
class ``k``, and every sequence of class ``k`` takes exactly ``k`` pieces. Which sequence a
piece goes to therefore follows from its rank in its class alone, and any number of workers
fill sequences independently. Documents may be cut, so they are cut where a piece fills its
share of a sequence exactly; only what is left at a document's end has an odd length.

Pieces that would leave a sequence of their class incomplete (fewer than ``k`` for class
``k``, whatever the number of documents) are packed together, longest first.

Rules for odd rows: a null or empty text is a document of the end token alone; equal
documents are packed once each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.store import materialise

PIECES = "start long, length long, ids binary, doc_tokens long"


class WordwiseTokenizer:
    """Token ids of whole texts, with every word encoded once.

    The tokenizer lower-cases, and it splits at white space and between letters and
    punctuation before anything else, so the ids of a text are those of its words, one
    after another.
    """

    def __init__(self, path: str, kept_words: int = 250_000):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        # Plain words need none of the tokenizer's cleaning, which costs more than encoding.
        self._plain = Tokenizer.from_file(path)
        self._plain.normalizer = normalizers.Sequence([])
        self._plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._kept_words = kept_words
        self._known: dict[bytes, bytes] = {}

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        split = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
        words = set().union(*split)
        known = self._known
        if len(known) > self._kept_words:
            known = self._known = {w: known[w] for w in words if w in known}
        new = words.difference(known)
        # "word," is "word" and ",".
        closed = [w for w in new if w[-1:] in (b",", b".") and w[-2:-1].isalpha()]
        self._encode(new.difference(closed).union(*((w[:-1], w[-1:]) for w in closed)).difference(known))
        for word in closed:
            known[word] = known[word[:-1]] + known[word[-1:]]
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _encode(self, words: set[bytes]) -> None:
        plain, other = [], []
        for word in words:
            text = word.decode()
            simple = text.isalpha() and (text.isascii() or (text == text.lower() and is_normalized("NFC", text)))
            (plain if simple else other).append(text)
        for text, found in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self._known[text.encode()] = np.array(found.ids, dtype="<u4").tobytes()
        if plain:
            ids = np.array(self._plain.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, dtype="<u4")
            joined, start = ids.tobytes(), 0
            for text, end in zip(plain, (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()):
                self._known[text.encode()] = joined[start:end]
                start = end


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordwiseTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordwiseTokenizer(path)


def cut_lengths(tokens: int, capacity: int, least: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, then exact halves, thirds and so on
    of one, until at most ``least`` tokens are left."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest > least:
        share = capacity // -(-capacity // rest)
        lengths.append(share)
        rest -= share
    return lengths + [rest] * (rest > 0)


def tokenize_and_cut(documents: DataFrame, key: str, tokenizer_path: str, end_id: int,
                     capacity: int = 4096) -> DataFrame:
    """Pieces of every document: ``key``, ``start``, ``length``, ``ids`` (little-endian
    unsigned 32-bit token ids) and ``doc_tokens``, the document's length with its end token.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    key_type = documents.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = worker_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                rows = []
                for doc, ids in zip(part[key], tokenizer.ids(part["text"].tolist())):
                    ids += end
                    tokens, start = len(ids) // 4, 0
                    for length in cut_lengths(tokens, capacity, capacity // 16):
                        rows.append((doc, start, length, ids[4 * start:4 * (start + length)], tokens))
                        start += length
                yield pd.DataFrame(rows, columns=[key, "start", "length", "ids", "doc_tokens"])

    return documents.select(key, "text").mapInPandas(cut, f"`{key}` {key_type}, {PIECES}")


def _pack_rest(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """First fit, longest piece first."""
    pieces = pieces.sort_values(["length", "_piece"], ascending=[False, True])
    filled = np.zeros(len(pieces), dtype=np.int64)
    places = []
    for length in pieces["length"]:
        bin_ = int(np.argmax(filled + length <= capacity))
        places.append((bin_, filled[bin_]))
        filled[bin_] += length
    return pd.DataFrame({"_piece": pieces["_piece"], "_bin": [b for b, _ in places], "offset": [o for _, o in places]})


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` (gapless from 0) and ``offset`` in that sequence.

    ``length`` must lie between 1 and ``capacity``. Columns of ``pieces`` named sequence_id
    or offset are replaced; other columns pass through.
    """
    spark = pieces.sparkSession
    rows = materialise(pieces.drop("sequence_id", "offset").withColumns({
        "_class": F.floor(F.lit(capacity) / F.col("length")).cast("int"),
        "_part": F.spark_partition_id(), "_piece": F.monotonically_increasing_id()}), "pieces")

    # Ranks in a class: the rank in the part, after the pieces of all earlier parts.
    earlier = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_class", "_part").agg(F.count("*").alias("_n"))
    before = counts.select("_class", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row for each class, at most as many as a sequence has tokens.
    totals = {r["_class"]: r["n"] for r in counts.groupBy("_class").agg(F.sum("_n").alias("n")).collect()}
    classes, full = [], 0
    for k in sorted(totals):
        classes.append((k, totals[k] // k, full))
        full += totals[k] // k
    fills = spark.createDataFrame(classes, "_class int, _full bigint, _first bigint")

    in_part = Window.partitionBy("_class", "_part").orderBy("_piece")
    ranked = (rows.withColumn("_rank", F.row_number().over(in_part) - 1)
              .join(before, ["_class", "_part"])
              .join(F.broadcast(fills), "_class")
              .withColumn("_bin", F.floor((F.col("_before") + F.col("_rank")) / F.col("_class"))))
    complete = F.col("_bin") < F.col("_full")
    ahead = Window.partitionBy("sequence_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    helpers = ["_class", "_part", "_piece", "_rank", "_before", "_full", "_first", "_bin"]
    filled = (ranked.where(complete)
              .withColumn("sequence_id", F.col("_first") + F.col("_bin"))
              .withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)).cast("long")))

    rest = ranked.where(~complete)
    placed = (rest.select("_piece", "length", F.lit(0).alias("_together")).groupBy("_together")
              .applyInPandas(lambda group: _pack_rest(group, capacity), "_piece long, _bin long, offset long")
              .withColumnRenamed("_bin", "_rest_bin"))
    packed_rest = (rest.join(placed, "_piece")
                   .withColumn("sequence_id", F.lit(full) + F.col("_rest_bin")))
    columns = [c for c in rows.columns if c not in helpers] + ["sequence_id", "offset"]
    return filled.select(*columns).unionByName(packed_rest.select(*columns))
