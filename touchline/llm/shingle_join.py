"""Groups of documents whose sets of word 5-grams have a Jaccard similarity of 0.75 or more.

The join is exact and size-aware. Documents with equal sets are one from the start.

* Light sets are small: they enumerate their subsets of the size that two similar sets must
  share, so meeting in a subset proves the link.
* Heavy sets are large: they put their first few shingles, in an order common to all
  documents, on inverted lists. Two similar sets always meet on some list; pairs that meet
  are verified on their whole sets.

The boundary between the two is where the counted work is least. Shingles of many documents
come last in the common order, which keeps lists short.

A group of near copies shares its lists, and checking all its pairs would cost the square of
its size. So each member is first checked against one common partner a round, and after a few
rounds only pairs on a list that are not yet connected are checked, all of them.

Words are runs of anything but white space, with A-Z in lower case. A text of one to four
words has one shingle, the whole of it. Rules for odd rows: null texts and texts without
words have an empty set and no links; equal rows are linked, so they share a component; keys
are whole numbers, and rows with a null key are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.store import materialise

WORDS = 5
#: Similarity as a fraction: LIKE / OF.
LIKE, OF = 3, 4
#: Sets larger than this are always heavy; their subsets would be too many.
LARGEST_LIGHT = 10
#: Work of verifying the pairs of one inverted-list entry, against that of one subset.
ENTRY_COST = 8
#: How many shingles may count as frequent, and the size of the bitmap that marks them.
MOST_FREQUENT, _FREQUENT_BITS = 4_000_000, 1 << 25
STAR_ROUNDS = 3
_CANDIDATE_BITS = 1 << 23
#: Spark builds bitmaps in buckets of this size.
_BUCKET_BYTES = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    return np.unique(_shingle_hashes(words))


def _shingle_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(hashes) - width + 1 + i]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return mixed


def least_overlap(a: int, b: int) -> int:
    """Shingles that sets of these sizes must share: LIKE/OF of their union."""
    return -(-LIKE * (a + b) // (LIKE + OF))


def similar_sizes(size: int) -> range:
    return range(-(-LIKE * size // OF), OF * size // LIKE + 1)


def list_entries(size: int) -> int:
    """How many of its first shingles a set must list to meet every similar one."""
    return size - -(-LIKE * size // OF) + 1


def subsets_of(tokens: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(key, own size, partner's size) for each similar size and shared subset of a light set."""
    for partner in similar_sizes(len(tokens)):
        sizes = sorted((len(tokens), partner))
        for subset in combinations(tokens.tolist(), least_overlap(*sizes)):
            digest = blake2b(np.array([*sizes, *subset], dtype=np.uint64).tobytes(), digest_size=8).digest()
            yield int.from_bytes(digest, "little", signed=True), len(tokens), partner


def cheapest_boundary(sets_of_size: dict[int, int]) -> int:
    """Largest light size that makes the counted work least."""
    def work(boundary: int) -> int:
        total = 0
        for size, n in sets_of_size.items():
            if size <= boundary:
                total += n * sum(comb(size, least_overlap(size, other)) for other in similar_sizes(size))
            else:
                total += n * ENTRY_COST * list_entries(size)
        return total

    return min(range(LARGEST_LIGHT + 1), key=work)


def _as_long(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def describe(documents: DataFrame, key: str) -> DataFrame:
    """One row for each document (``doc``, ``size``, ``digest`` of its set), and rows without
    ``doc`` for shingles of several documents in a batch (``token``, ``size``: how many)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc"].astype("Int64"), "size": [len(s) for s in sets],
                                "digest": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets], "token": None})
            tokens = np.sort(np.concatenate(sets)) if sets else np.zeros(0, dtype=np.uint64)
            starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])) if len(tokens) else tokens
            counts = np.diff(np.append(starts, len(tokens)))
            often = counts > 1
            yield pd.DataFrame({"doc": pd.array([None] * int(often.sum()), dtype="Int64"), "size": counts[often],
                                "digest": None, "token": _as_long(tokens[starts[often]]) if len(tokens) else []})

    return (documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), "text")
            .mapInPandas(read, "doc long, size long, digest binary, token long"))


def _bitmap(places: DataFrame, bits: int) -> np.ndarray:
    """``bits`` bits of which those at the given ``place`` are set, built in the tasks."""
    rows = (places.select((F.col("place") + 1).alias("place"))
            .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bitmap = np.zeros((bits // 8 // _BUCKET_BYTES, _BUCKET_BYTES), dtype=np.uint8)
    for row in rows:
        bitmap[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap.ravel()


def _frequent(described: DataFrame) -> np.ndarray:
    """A bitmap of the places of frequent shingles. A few others share their places, which does no harm:
    only the order of lists depends on it."""
    tokens = described.where("doc is null").groupBy("token").agg(F.sum("size").alias("n"))
    tokens = materialise(tokens, "repeated-shingles")
    least, marked = 2, 0
    for row in tokens.groupBy("n").agg(F.count("*").alias("tokens")).orderBy(F.desc("n")).toLocalIterator():
        marked += row["tokens"]
        if marked > MOST_FREQUENT:
            least = row["n"] + 1
            break
    place = F.pmod("token", F.lit(_FREQUENT_BITS))
    return _bitmap(tokens.where(F.col("n") >= least).select(place.alias("place")), _FREQUENT_BITS)


def _marked(tokens: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = tokens & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _keys(documents: DataFrame, key: str, boundary: int, frequent: np.ndarray) -> DataFrame:
    """Subset keys of light sets (``partner`` set) and list entries of heavy ones."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def enumerate_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, keys, sizes, partners = [], [], [], []
            for doc, text in zip(batch["doc"], batch["text"]):
                tokens = shingles(text)
                if not len(tokens):
                    continue
                found = []
                if len(tokens) <= boundary:
                    found = list(subsets_of(tokens))
                if OF * len(tokens) > LIKE * boundary:
                    last = _marked(tokens, shared.value)
                    first = np.concatenate([tokens[~last], tokens[last]])[:list_entries(len(tokens))]
                    keys.append(_as_long(first))
                    docs.append(np.full(len(first), doc))
                    sizes.append(np.full(len(first), len(tokens)))
                    partners.append(np.zeros(len(first), dtype=np.int64))
                if found:
                    light = np.array(found, dtype=np.int64)
                    keys.append(light[:, 0])
                    docs.append(np.full(len(light), doc))
                    sizes.append(light[:, 1])
                    partners.append(light[:, 2])
            columns = (docs, keys, sizes, partners)
            yield pd.DataFrame(dict(zip(("doc", "key", "size", "partner"),
                                        (np.concatenate(c) if c else np.zeros(0, dtype=np.int64) for c in columns))))

    return (documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), "text")
            .mapInPandas(enumerate_keys, "doc long, key long, size int, partner int"))


def _light_links(subsets: DataFrame) -> DataFrame:
    """Sets of the two sizes of a subset, each linked to the smallest of the other size."""
    least = subsets.groupBy("key", F.col("size").alias("other")).agg(F.min("doc").alias("b"))
    return (subsets.join(least, "key").where("other = partner").select(F.col("doc").alias("a"), "b").where("a != b"))


def _similar(a: str, b: str) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return F.least(a, b) * OF >= F.greatest(a, b) * LIKE


def _enough_lists(a: str, b: str, common: str) -> Column:
    """Whether sets that share this many list entries can still be similar.

    All that two sets share among the first shingles of both is on lists; what follows can
    add no more than the rest of the set whose entries end first.
    """
    least = F.floor((LIKE * (F.col(a) + F.col(b)) + LIKE + OF - 1) / (LIKE + OF))
    rest = F.floor((LIKE * F.greatest(a, b) + OF - 1) / OF) - 1
    return F.col(common) >= least - rest


def _sets(documents: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``doc`` and ``tokens`` (sorted hashes) of the documents ``wanted``.

    A bitmap of fixed size says whose sets are needed; a few others may slip in.
    """
    place = F.pmod(F.xxhash64("doc"), F.lit(_CANDIDATE_BITS))
    shared = documents.sparkSession.sparkContext.broadcast(_bitmap(wanted.select(place.alias("place")), _CANDIDATE_BITS))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(shared.value, bitorder="little")
        for batch in batches:
            part = batch[bits[batch["place"].to_numpy()] == 1]
            yield pd.DataFrame({"doc": part["doc"], "tokens": [
                shingles(t).tobytes() for t in part["text"]]})

    return materialise(
        documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), "text")
        .select("doc", "text", place.alias("place")).mapInPandas(read, "doc long, tokens binary")
        .dropDuplicates(["doc"]), "sets")


def _verified(documents: DataFrame, key: str, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole sets are similar."""
    pairs = materialise(pairs, "pairs")
    if pairs.isEmpty():
        return pairs
    sets = _sets(documents, key, pairs.select(F.col("a").alias("doc")).union(pairs.select("b")))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for a, b in zip(batch["a_tokens"], batch["b_tokens"]):
                both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
                common = int((both[1:] == both[:-1]).sum())
                similar.append(OF * common >= LIKE * (len(both) - common))
            yield batch.loc[np.array(similar, dtype=bool), ["a", "b"]]

    joined = (pairs.join(sets.select(F.col("doc").alias("a"), F.col("tokens").alias("a_tokens")), "a")
              .join(sets.select(F.col("doc").alias("b"), F.col("tokens").alias("b_tokens")), "b"))
    return materialise(joined.mapInPandas(check, "a long, b long"), "similar")


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components once ``links`` are added to them."""
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def _with_components(entries: DataFrame, components: DataFrame) -> DataFrame:
    return (entries.join(components, entries["doc"] == components["node"], "left").drop("node")
            .withColumn("component", F.coalesce("component", "doc")))


def _open_lists(entries: DataFrame) -> DataFrame:
    """Entries of lists whose documents aren't all connected yet."""
    parts = (entries.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("key"))
    return entries.join(parts, "key", "left_semi")


def _one_partner_each(entries: DataFrame, salt: int) -> DataFrame:
    """For every document the partner that heads most of its lists, if it may be similar.

    First, lists are headed by the document that shares most of its shingles, which is as a
    rule the one that the others were copied from; later by one that ``salt`` picks.
    """
    order = F.xxhash64("doc", F.lit(salt))
    if salt == 0:
        shared = entries.groupBy("doc").agg((-F.count("*") / F.first("size")).alias("order"))
        entries, order = entries.join(shared, "doc"), F.col("order")
    heads = entries.groupBy("key").agg(F.min(F.struct(
        order.alias("order"), F.col("doc").alias("b"), F.col("size").alias("b_size"),
        F.col("component").alias("b_component"))).alias("head"))
    return (entries.join(heads, "key").where("component != head.b_component").where(_similar("size", "head.b_size"))
            .groupBy("doc", "size", "head.b", "head.b_size").agg(F.count("*").alias("common"))
            .where(_enough_lists("size", "b_size", "common"))
            .groupBy(F.col("doc").alias("a")).agg(F.max_by("b", F.struct("common", "b")).alias("b")))


def _all_unconnected(entries: DataFrame) -> DataFrame:
    """Every pair that meets on enough lists and isn't connected, each once.

    The largest component of a list is never paired with itself.
    """
    sizes = entries.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    marked = entries.join(main, "key")
    rest = marked.where("component != main").select("key", "doc", "size", "component")
    other = marked.select("key", F.col("doc").alias("b"), F.col("size").alias("b_size"),
                          F.col("component").alias("b_component"), (F.col("component") == F.col("main")).alias("b_main"))
    return (rest.join(other, "key").where("component != b_component and (b_main or doc < b)")
            .where(_similar("size", "b_size"))
            .groupBy(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b"))
            .agg(F.count("*").alias("common"), F.first("size").alias("size"), F.first("b_size").alias("b_size"))
            .where(_enough_lists("size", "b_size", "common")).select("a", "b"))


def similar_groups(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """For every document ``doc``, the ``size`` of its set and its ``component``: the smallest
    key that links lead to, its own included."""
    described = materialise(describe(documents, key), "shingle-sets")
    known = described.where("doc is not null").select("doc", "size", "digest")
    counts = {r["size"]: r["n"] for r in known.where(F.col("size").between(1, LARGEST_LIGHT))
              .groupBy("size").agg(F.count("*").alias("n")).collect()}
    boundary = cheapest_boundary(counts)

    # Equal sets are linked to the smallest of them; only that one is searched.
    full = known.where("size > 0")
    first = full.groupBy("digest").agg(F.min("doc").alias("first"))
    twins = full.join(first, "digest").where("doc != first").select(F.col("doc").alias("a"), F.col("first").alias("b"))
    twins = materialise(twins.distinct(), "equal-sets")

    keys = _keys(documents, key, boundary, _frequent(described))
    met = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keys.join(met, "key", "left_semi")
    shared = materialise(shared.join(twins, shared["doc"] == twins["a"], "left_anti"), "shared-keys")

    components = connected_components(twins.unionByName(_light_links(shared.where("partner > 0"))))
    entries = shared.where("partner = 0").select("key", "doc", "size")
    for salt in range(STAR_ROUNDS):
        opened = _open_lists(_with_components(entries, components))
        found = _verified(documents, key, _one_partner_each(opened, salt))
        if found.isEmpty():
            break
        components = _joined(components, found)
    opened = _open_lists(_with_components(entries, components))
    found = _verified(documents, key, _all_unconnected(opened))
    if not found.isEmpty():
        components = _joined(components, found)
    return _with_components(known.select("doc", "size"), components).select("doc", "size", "component")
