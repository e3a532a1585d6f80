"""Archive round trip and shuffling on small made-up rows."""

import base64
import hashlib
import re
from math import comb

import numpy as np
import pytest

from touchline.llm import jobs, shuffling, warc


def test_archive_round_trip(spark, tmp_path):
    payloads = [(1, "http://a/", b"same"), (2, None, b"same"), (3, "http://c/\r\nX: y", b"other"),
                (4, "http://d/", None), (5, "http://e/", b""), (6, "http://f/", b"a" * 100_000), (6, "http://f/", b"a" * 100_000)]
    records = spark.createDataFrame(payloads, "record_id long, uri string, payload binary")
    warc.write_archive(records, str(tmp_path / "archive"), "2026-01-10T00:00:00Z")
    rows = warc.read_archive(spark, str(tmp_path / "archive")).collect()
    assert len(rows) == 7
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 4
    responses = {1: 2, 2: None, 3: None, 4: 5, 5: None, 6: None}
    original = {i: (p or b"") for i, _, p in payloads}
    for row in rows:
        payload = original[row.record_id]
        assert bytes(row.payload) == payload and row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.refers_to == responses[row.record_id]
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
        header, _, block = bytes(row.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(block) - 4
        assert block == (payload if row.record_type == "response" else b"") + b"\r\n\r\n"
        assert "X" not in fields


def test_short_payloads_are_always_responses(spark, tmp_path):
    records = spark.createDataFrame([(1, "", b"x"), (2, "", b"x")], "record_id long, uri string, payload binary")
    warc.write_archive(records, str(tmp_path / "archive"), "2026-01-10T00:00:00Z", min_revisit_bytes=2)
    assert {r.record_type for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()} == {"response"}


def test_communication_matrix_has_exact_sums():
    matrix = shuffling.communication_matrix([5, 0, 7, 3], [4, 4, 4, 3], seed=1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 7, 3] and matrix.sum(axis=0).tolist() == [4, 4, 4, 3]


def test_communication_matrix_of_very_many_rows():
    sent, received = [30_000_000_000, 5, 0, 9_999_999_995], shuffling.even_sizes(40_000_000_000, 24)
    matrix = shuffling.communication_matrix(sent, received, seed=1)
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sent and matrix.sum(axis=0).tolist() == received
    assert len(set(matrix[0].tolist())) > 12  # drawn, not dealt out evenly


@pytest.mark.parametrize("good, bad, drawn", [(5, 7, 6), (1, 30, 4), (300, 20, 310), (40, 0, 9)])
def test_draws_have_hypergeometric_chances(good, bad, drawn):
    rng = np.random.default_rng(4)
    found = np.bincount([shuffling.draw_hypergeometric(rng, good, bad, drawn) for _ in range(20_000)], minlength=good + 1)
    for k, n in enumerate(found):
        chance = comb(good, k) * comb(bad, drawn - k) / comb(good + bad, drawn) if k <= drawn else 0
        assert abs(n / 20_000 - chance) < 0.02 and (chance or not n)


def test_shards_are_even_gapless_and_mixed(spark):
    rows = [(i if i % 10 else None, "shard is replaced") for i in range(1000)] + [(7, "x")] * 3
    dealt = shuffling.shuffle_into_shards(spark.createDataFrame(rows, "id long, shard string"), 8, block_rows=50).collect()
    assert sorted(r.id or 0 for r in dealt) == sorted(i or 0 for i, _ in rows)
    slots = {}
    for r in dealt:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    # Ids that were neighbours are spread over all shards.
    assert len({r.shard for r in dealt if r.id and r.id < 60}) == 8
    order = [r.slot for r in sorted((r for r in dealt if r.id), key=lambda r: r.id)]
    assert abs(np.corrcoef(np.arange(len(order)), order)[0, 1]) < 0.2


def test_empty_table_gives_no_shards(spark):
    assert shuffling.shuffle_into_shards(spark.createDataFrame([], "id long"), 4).count() == 0


def test_texts_go_through_the_shuffle(spark, tmp_path, monkeypatch):
    texts = ["one", None, "żółw", "one"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    shuffled = []
    deal = shuffling.shuffle_into_shards
    monkeypatch.setattr(shuffling, "shuffle_into_shards", lambda df, n: shuffled.append(deal(df, n)) or shuffled[-1])
    rows = jobs.shuffle_documents(spark, str(tmp_path), shards=2).collect()
    assert {r.doc_id: r.text for r in shuffled[0].collect()} == dict(enumerate(texts))
    assert {r.doc_id: r.size for r in rows} == {0: 11, 1: 8, 2: 15, 3: 11}
    assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_rows_are_moved_once(spark, capsys):
    rows = spark.createDataFrame([(1, "one"), (2, "two")], "id long, text string")
    shuffling.shuffle_into_shards(rows, 2).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert moved and sum("text#" in columns for columns in moved) <= 1
