"""SimHash groups against a plain pairwise comparison, on made-up texts."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from touchline.llm import fingerprints as fp


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits):
    """Smallest document reachable over fingerprints that differ in two bits at most."""
    group, changed = {doc: doc for doc in bits}, True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_equal_the_definition(spark):
    texts = [None, "", " \n\t", "One", "one", "two words", "three short words", "a b c d",
             "no-break space stays", "Łódź ŁÓDŹ É é", "x\x1cy z\x0bw", "a b c " * 50]
    found = fp.fingerprints(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id").collect()
    assert [r.bits % 2 ** 64 for r in sorted(found)] == [plain_fingerprint(t) for t in texts]


def test_very_long_texts_are_read_whole(monkeypatch):
    text = " ".join(random.Random(1).choices("abcdefgh", k=5_000))
    whole = fp.fingerprint(text)
    monkeypatch.setattr(fp, "_CHUNK", 7)
    assert fp.fingerprint(text) == whole and whole % 2 ** 64 == plain_fingerprint(text)


def test_segment_counts(spark):
    values = [0, -1, 1, -2 ** 63, 2 ** 63 - 1, 0x123456789ABCDEF0]
    got = spark.createDataFrame([(v,) for v in values], "v long").select("v", fp.segment_counts(F.col("v")).alias("c")).collect()
    for v, c in got:
        assert [c >> 2 * i & 3 for i in range(32)] == [(v >> 2 * i & 3).bit_count() for i in range(32)]


@pytest.mark.parametrize("spread", [3, 12, 64])
def test_links_connect_what_is_similar(spark, spread):
    """Fingerprints that differ from a few centres in random bits, some of them densely packed."""
    draw = random.Random(spread)
    values = {0, 2 ** 64 - 1, 2 ** 63}
    for _ in range(4):
        centre = draw.getrandbits(64)
        for _ in range(60):
            values.add(centre ^ sum(1 << b for b in draw.sample(range(spread), draw.randint(0, 3))))
    bits = dict(enumerate(draw.sample(sorted(values), len(values))))
    table = spark.createDataFrame([(d, b - 2 ** 64 if b >> 63 else b) for d, b in bits.items()], "doc long, bits long")
    links = [(r.a, r.b) for r in fp.similar_links(table).collect()]
    group = {doc: doc for doc in bits}
    for _ in bits:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert all((bits[a] ^ bits[b]).bit_count() <= 2 for a, b in links)
    assert group == plain_groups(bits)


def test_groups_of_documents(spark):
    draw = random.Random(5)
    texts = [None, "", "one", "ONE", "x"]
    for _ in range(5):
        words = [str(draw.randrange(10 ** 6)) for _ in range(300)]
        for _ in range(6):
            copy = list(words)
            copy[draw.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts)) + [(7, texts[7]), (None, "one")]
    docs = spark.createDataFrame([(*r, 0, "c") for r in rows], "doc_id long, text string, bits int, component string")
    found = fp.similar_groups(docs).collect()
    bits = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = plain_groups(bits)
    assert Counter((r.doc, r.bits % 2 ** 64, r.component) for r in found) == Counter(
        (d, bits[d], group[d]) for d, _ in rows if d is not None)
    assert len(set(group.values())) < len(texts)
    assert fp.similar_groups(docs.limit(0)).count() == 0
