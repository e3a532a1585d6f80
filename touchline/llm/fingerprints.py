"""Near copies by SimHash: documents whose 64-bit fingerprints differ in at most two bits.

A fingerprint bit is set if more than half of the text's word 3-grams, repeats included, have it set in
their hash. Similar fingerprints are found in two steps:

* Each fingerprint is cut into 32 segments of two bits and mapped to the number of bits set in each. The
  Manhattan distance of two such vectors is never more than the number of differing bits. Vectors at
  most two apart meet in a grid cell that is at most one step from both, so every fingerprint enters its own cell and
  those next to it. Only fingerprints that share a cell go on. With so many segments, few meet by chance.
* These are checked exactly. Two fingerprints differ in at most two bits if, and only if, some value differs
  from both in at most one. All fingerprints around one value are similar to each other, so they are
  linked to one of them instead of in pairs. There are at most 65 of them, however many documents are alike.

Equal fingerprints are one from the start. Words are runs of anything but ASCII white space, with A-Z in lower
case; a text of one or two words counts as one gram. Rules for odd rows: null texts and texts without words have
fingerprint zero and are compared like any other; repeated rows come back as often as they came, in the same
group; rows with a null key are left out; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.store import materialise

GRAM_WORDS = 3
SEED = 42
BITS = 64
#: Grams whose bits are counted at once, which bounds the memory that a very long text takes.
_CHUNK = 1 << 17


def fingerprint(text: str | None) -> int:
    """The SimHash of a text as a signed 64-bit number."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(GRAM_WORDS)] if len(words) >= GRAM_WORDS else [[w] for w in words]
    grams = zip(*shifted)
    total, counts = max(1, len(words) - GRAM_WORDS + 1), np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        size = min(_CHUNK, total - start)
        hashes = np.fromiter((xxh64_intdigest(b" ".join(next(grams)), SEED) for _ in range(size)), np.uint64, size)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, key: str) -> DataFrame:
    """``doc`` and ``bits`` of every document."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "bits": [fingerprint(t) for t in batch["text"]]})

    return (documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), "text")
            .mapInPandas(read, "doc long, bits long"))


#: The lower bit of every segment.
_LOWER = 0x5555555555555555


def segment_counts(bits: Column) -> Column:
    """Set bits of each segment, 0 to 2, in the place of the segment."""
    first, second = bits.bitwiseAND(F.lit(_LOWER)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(_LOWER))
    return first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))


def _masks(of_segment: tuple[int, ...], width: int) -> list[Column]:
    """Zero, and each of ``of_segment`` moved to every segment of ``width`` bits."""
    masks = [0] + [m << i for i in range(0, BITS, width) for m in of_segment]
    return [F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in masks]


def similar_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents of ``distinct`` (``doc``, ``bits``; each fingerprint once)
    whose fingerprints differ in at most two bits."""
    # Flipping the lower bit of a segment steps between 0 and 1, flipping both between 1 and 2. Other counts would
    # become 3, which no segment has.
    cell = F.col("cell")
    cells = distinct.withColumn("cell", segment_counts(F.col("bits"))).select(
        "doc", "bits", F.explode(F.array(*[cell.bitwiseXOR(m) for m in _masks((1, 3), 2)])).alias("cell"))
    cells = cells.where(cell.bitwiseAND(F.shiftrightunsigned(cell, 1)).bitwiseAND(F.lit(_LOWER)) == 0)
    shared = materialise(cells.groupBy("cell").agg(F.min("bits").alias("least"), F.max("bits").alias("most"))
                         .where("least != most").select("cell"), "shared-cells")
    near = cells.join(shared, "cell", "left_semi").select("doc", "bits").distinct()
    around = near.select("doc", F.explode(F.array(*[F.col("bits").bitwiseXOR(m) for m in _masks((1,), 1)])).alias("centre"))
    return (around.groupBy("centre").agg(F.collect_list("doc").alias("docs")).where("size(docs) > 1")
            .select(F.array_min("docs").alias("a"), F.explode("docs").alias("b")).where("a != b").distinct())


def similar_groups(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``doc``, ``bits`` and ``component``, the smallest document reachable over similar fingerprints."""
    described = materialise(fingerprints(documents, key), "fingerprints")
    distinct = materialise(described.groupBy("bits").agg(F.min("doc").alias("doc")), "distinct-fingerprints")
    components = connected_components(similar_links(distinct))
    of_bits = (distinct.join(components, distinct["doc"] == components["node"], "left")
               .select("bits", F.coalesce("component", "doc").alias("component")))
    return described.join(of_bits, "bits").select("doc", "bits", "component")
