"""Learned scores, embedding search and packing on made-up rows."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import attention_lm, language, packing, toxicity, unigrams, vector_index
from touchline.llm.jobs import join_scores
from touchline.llm.store import sample_below

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")


def text(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def test_toxicity_separates_marked_texts(spark):
    """Insults are made up: a few words that only texts with label 1 have."""
    rng = random.Random(1)
    rows = []
    for i in range(400):
        words = text(rng, "abcdefgh", 60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["blockhead", "nitwit"]) + ","
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(400, None, 0), (401, "", 0), (402, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs.where("doc_id % 5 != 0"), "doc_id")
    assert 0 < len(model.index) < 2_000
    scored = toxicity.score(docs, model).where("doc_id % 5 = 0 and doc_id < 400").collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in scored]) > 0.95
    empty = {r.score for r in toxicity.score(docs, model).where("doc_id in (400, 401)").collect()}
    assert len(empty) == 1 and 0 < empty.pop() < 0.5


def test_languages_by_words_and_by_letters(spark):
    rng = random.Random(2)
    alphabets = {"aa": "abcdefgh", "bb": "mnopqrst"}
    rows = [(i, text(rng, alphabets[lang], 30), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id")
    new = [(0, "zzz " + text(rng, "abcdefgh", 3)), (1, text(rng, "mnopqrst", 3).upper()), (2, None), (3, ""), (4, "12, 3!")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"), "doc_id")
    assert language.Scorer(nothing).text("word") == ("und", 0.0)


def test_language_with_few_rows_is_learned(spark):
    rng = random.Random(12)
    rows = [(i, text(rng, "abcdefgh" if i % 2 else "mnopqrst", 30), "aa" if i % 2 else "bb") for i in range(2000)]
    rows += [(2000 + i, text(rng, "uvwxyz", 30), "cc") for i in range(2)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id",
                         sample_rows=60, known_words=300, known_grams=300)
    assert model.languages == ["aa", "bb", "cc"]
    scorer = language.Scorer(model)
    assert [scorer.text(text(rng, letters, 20))[0] for letters in ("abcdefgh", "mnopqrst", "uvwxyz")] == ["aa", "bb", "cc"]


def test_nearest_vectors_equal_brute_force_when_all_cells_are_visited(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 8))
    vectors[10] = vectors[11] = vectors[12]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [1.0, None] * 4), (304, [1.0]), (305, [float("inf")] * 8)]
    usable = vector_index.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    assert usable.count() == 300
    found = vector_index.search(usable, usable.where("id % 10 = 0"), vector_index.fit(usable, 4), 5, 1.0, 64, 8).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for query in range(0, 300, 10):
        near = unit @ unit[query]
        near[query] = -2
        want = sorted(range(300), key=lambda i: (-round(near[i], 12), i))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == want


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(4)
    a, b = rng.random(6), rng.random(7)
    order = list(vector_index.cells_by_distance(a, b))
    sums = [a[i] + b[j] for i, j in order]
    assert len(set(order)) == 42 and sums == sorted(sums)


@needs_tokenizer
def test_word_by_word_ids_are_the_tokenizers_own():
    from tokenizers import Tokenizer

    texts = ["It's a Test, don't.", "é́ É,é. x", "ΣΑΣ. ΟΣ, ab\x1ccd", "a.., b ..c, 12,3 4.", "a\xa0b, <|endoftext|>", "", None]
    whole = Tokenizer.from_file(TOKENIZER)
    for text_, ids in zip(texts, packing.WordwiseTokenizer(TOKENIZER).ids(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text_ or "", add_special_tokens=False).ids


@needs_tokenizer
def test_every_token_is_packed_once_with_little_padding(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, "abcdefgh", rng.choice([1, 5, 40, 300, 900]))) for i in range(200)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = packing.pack(packing.tokenize_and_cut(docs, "doc_id", TOKENIZER, 2, capacity=512), capacity=512).collect()
    sequences, found = {}, {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 512
    whole = packing.WordwiseTokenizer(TOKENIZER)
    for doc, value in rows:
        assert b"".join(ids for _, ids in sorted(found[doc])) == whole.ids([value])[0] + np.array([2], "<u4").tobytes()
    assert sum(r.length for r in packed) > 0.95 * 512 * len(sequences)


def test_unigram_scores_equal_direct_counts(spark):
    rows = [(i, t) for i, t in enumerate(["A b a", "a c", "", None, "b b z", "new"] * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("trains", F.col("doc_id") % 3 != 2)
    words = {i: (t or "").lower().split() + ["<end>"] for i, t in rows}
    counts = {}
    for i, w in words.items():
        for x in w if i % 3 != 2 else []:
            counts[x] = counts.get(x, 0) + 1
    total = sum(counts.values())
    for r in unigrams.unigram_scores(docs, "doc_id", "trains").collect():
        want = sum(np.log10((counts.get(x, 0) + 1) / (total + len(counts) + 1)) for x in words[r.doc])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc]), sum(x in counts for x in words[r.doc]), total)
        assert abs(r.base_score - want) < 1e-9


def one_by_one(model, ids, end_id):
    """Score of a text, each id from the window that it is scored in and nothing after it.

    Checks on the way that the probabilities of all next ids add up to one.
    """
    stream, total = np.concatenate([[end_id], ids, [end_id]]).astype(int), 0.0
    for i in range(len(ids) + 1):
        first = max(0, -(-(i + 1 - attention_lm.WINDOW) // attention_lm.STRIDE)) * attention_lm.STRIDE
        seen = np.zeros(attention_lm.WINDOW, dtype=int)
        seen[:i + 1 - first] = model.row[stream[first:i + 1]]
        logits = attention_lm._forward(model.weights, seen[None])["logits"][0, i - first].astype(float)
        of_class = np.exp(logits) / np.exp(logits).sum()
        chance = of_class[model.group] * 10 ** (model.log_share + model.log_follows[seen[i - first], model.row])
        unused = of_class[np.setdiff1d(np.arange(attention_lm.CLASSES), model.group)].sum()
        assert chance.sum() + unused == pytest.approx(1, abs=1e-4)
        total += np.log10(chance[stream[i + 1]])
    return total


def test_attention_model_learns_and_windows_score_each_id_once():
    rng = np.random.default_rng(8)
    texts = [np.tile(rng.permutation(6), rng.integers(1, 40)) for _ in range(200)]
    counts = np.bincount(np.concatenate(texts), minlength=10) + np.bincount([9], minlength=10) * len(texts)
    row = attention_lm.embedding_rows(counts)
    pairs = np.bincount(np.concatenate([attention_lm.count_pairs(t, row, 9) for t in texts]),
                        minlength=attention_lm.KNOWN_IDS**2)
    windows = attention_lm.draw_windows(texts, 9, ids_per_window=1)
    assert windows.shape[1] == attention_lm.WINDOW + 1 and abs(len(windows) / counts.sum() - 1) < 0.1
    assert (windows == attention_lm.draw_windows(texts, 9, ids_per_window=1)).all()
    model = attention_lm.train(attention_lm.untrained(counts, pairs, end_id=9), windows, steps=150)
    some = texts[:20] + [np.zeros(0, dtype=np.int64), texts[0]]
    scores = attention_lm.log10_probabilities(model, some)
    frequency = np.log10((counts + 1) / (counts + 1).sum())
    assert scores[:20].sum() > 0.8 * sum(frequency[t].sum() + frequency[9] for t in texts[:20]) and scores[20] < 0
    assert scores[21] == pytest.approx(scores[0])
    assert scores == pytest.approx([one_by_one(model, t, 9) for t in some], rel=1e-4)
    lengths = np.array([50, 1, 48, 49, 200])
    text_, begin = attention_lm._windows(lengths)
    scored = np.zeros(5, dtype=int)
    for t, s in zip(text_, begin):
        place = np.arange(attention_lm.WINDOW)
        scored[t] += ((s + place < lengths[t]) & ((s == 0) | (place >= attention_lm.WINDOW - attention_lm.STRIDE))).sum()
    assert scored.tolist() == lengths.tolist()


def test_every_id_is_learned_once():
    texts = [np.arange(100 * i, 100 * i + n) for i, n in enumerate([70, 0, 3, 55])]
    windows = attention_lm.all_windows(texts, 9)
    expected = np.concatenate([np.append(t, 9) for t in texts])
    learned = windows[:, 1:].ravel()
    repeated = len(learned) - len(expected)
    assert 0 <= repeated < attention_lm.WINDOW
    assert (np.delete(learned, np.s_[-attention_lm.WINDOW:-attention_lm.WINDOW + repeated]) == expected).all()
    assert attention_lm.all_windows([np.array([5])], 9)[0, -3:].tolist() == [9, 5, 9]


def test_training_in_tasks_uses_all_texts(spark):
    """Made-up ids: every text counts up from a random id."""
    rng = np.random.default_rng(3)
    texts = [(np.arange(rng.integers(50, 400)) + rng.integers(0, 40)) % 40 for _ in range(300)]
    rows = [(i, i, i % 5 != 0, t.astype("<u2").tobytes()) for i, t in enumerate(texts)]
    schema = "doc long, text_hash long, trains boolean, ids binary"
    encoded = spark.createDataFrame(rows, schema).repartition(3)
    model = attention_lm.fit(encoded, ids=42, end_id=41, first_windows=2_000)
    scores = {r.doc: r.score for r in attention_lm.score(encoded, model).collect()}
    held_out = [i for i in range(300) if i % 5 == 0]
    assert len(scores) == 300
    assert sum(scores[i] for i in held_out) > -0.1 * sum(len(texts[i]) for i in held_out)
    again = attention_lm.train_everywhere(encoded, model, rate=0.01)
    assert any((again.weights[k] != model.weights[k]).any() for k in model.weights)
    nothing = attention_lm.fit(encoded.where("false"), ids=42, end_id=41)
    assert attention_lm.score(encoded, nothing).where("score < 0").count() == 300
    assert attention_lm.score(encoded.where("false"), nothing).count() == 0


def test_repeated_and_null_keys_keep_their_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d"), (None, "a"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("trains", F.lit(True))
    found = unigrams.unigram_scores(docs, "doc_id", "trains")
    assert sorted((r.doc or 0, r.n_tokens) for r in found.collect()) == [(0, 1), (0, 2), (1, 2), (1, 4), (1, 4), (2, 1)]
    assert {r.train_tokens for r in found.collect()} == {14}
    scores = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash"),
                         F.length(F.coalesce("text", F.lit(""))).cast("double").alias("score"))
    assert sorted((r.n_tokens, r.score) for r in join_scores(found, scores).collect()) == [
        (1, 0.0), (1, 0.0), (2, 1.0), (2, 1.0), (4, 5.0), (4, 5.0)]
    assert unigrams.unigram_scores(docs.where("false"), "doc_id", "trains").count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(9)
    shapes = {"embed": (12, 16), "place": (attention_lm.WINDOW, 16), "query": (16, 16), "key": (16, 16), "value": (16, 16),
              "inner": (32, 48), "inner_bias": (48,), "outer": (48, 64), "outer_bias": (64,)}
    w = {k: rng.standard_normal(s) * 0.3 for k, s in shapes.items()}
    rows, target = rng.integers(0, 12, (2, attention_lm.WINDOW)), rng.integers(0, 64, (2, attention_lm.WINDOW))

    def loss():
        logits = attention_lm._forward(w, rows)["logits"]
        logits = logits - np.log(np.exp(logits).sum(axis=2, keepdims=True))
        return -np.take_along_axis(logits, target[:, :, None], 2).mean()

    gradients = attention_lm._gradients(w, rows, target)
    for name, g in gradients.items():
        at = tuple(rng.integers(0, n) for n in w[name].shape)
        kept = w[name][at]
        w[name][at] = kept + 1e-5
        up = loss()
        w[name][at] = kept - 1e-5
        assert abs((up - loss()) / 2e-5 - g[at]) < 1e-5, name
        w[name][at] = kept


def test_key_hash_is_crc32_of_the_number_as_text(spark):
    from touchline.llm.store import key_bucket

    got = spark.range(50).select("id", key_bucket("id", 7).alias("b")).collect()
    assert all(r.b == crc32(str(r.id).encode()) % 7 for r in got)


def test_samples_are_never_empty():
    assert sample_below(20_000, 0) == 0
    assert sample_below(20_000, 500) == 2 ** 63 - 1
    for total in (10 ** 6, 10 ** 11, 10 ** 15):
        assert sample_below(20_000, total) / 2 ** 63 * total == pytest.approx(20_000, rel=1e-3)
