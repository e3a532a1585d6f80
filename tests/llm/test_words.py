"""Periodic runs and spelling variants against plain versions, on made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline.llm import periodic_runs, spelling


def plain_runs(words):
    """Every longest stretch of a period, tried for all periods and kept for the smallest one."""
    runs, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(24, 3 * q):
                runs.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in runs.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_text(draw):
    """Random words with repeated stretches, some of which repeat parts of themselves."""
    words = []
    for _ in range(draw.randint(1, 5)):
        words += draw.choices("abcd", k=draw.randint(0, 30))
        unit = draw.choices("ab", k=draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 40, 70]))
        if draw.random() < 0.3:
            unit = unit * 2 + draw.choices("ab", k=5)
        times = draw.uniform(1.5, 6)
        words += (unit * 7)[:int(len(unit) * times)]
    return words


@pytest.mark.parametrize("batch_words", [1 << 19, 200])
def test_runs_equal_a_plain_search(monkeypatch, batch_words):
    monkeypatch.setattr(periodic_runs, "_BATCH_WORDS", batch_words)
    draw = random.Random(7)
    texts = [made_up_text(draw) for _ in range(150)] + [["same"] * 3000, ["x"] * 23, ["x"] * 24]
    found = [runs for batch in periodic_runs._batches([" ".join(t) for t in texts])
             for runs in periodic_runs._runs_of_texts(batch)]
    assert found == [plain_runs(t) if len(t) < 3000 else [(0, 3000, 1)] for t in texts]
    assert sum(map(len, found)) > 100


def test_collapsed_texts(spark):
    draw = random.Random(9)
    texts = [made_up_text(draw) for _ in range(20)]
    rows = [(i, "\t ".join(t)) for i, t in enumerate(texts)] + [(100, None), (101, ""), (102, " one\x0btwo  "), (None, "x " * 30), (0, "\t ".join(texts[0]))]
    docs = spark.createDataFrame([(*r, "c", 1) for r in rows], "doc_id long, text string, runs string, doc int")
    found = periodic_runs.collapse_runs(docs, "doc_id").withColumn("best", periodic_runs.strongest(F.col("runs"))).collect()
    assert len(found) == len(rows)
    by_doc = {r.doc: r for r in found}
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        assert [tuple(r) for r in by_doc[i].runs] == runs and by_doc[i].collapsed == collapsed(words, runs)
        if runs:
            assert tuple(by_doc[i].best) == min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]))
    assert (by_doc[100].collapsed, by_doc[101].collapsed, by_doc[102].collapsed) == ("", "", "one two ")
    assert by_doc[100].best is None and by_doc[None].collapsed == "x"
    assert periodic_runs.collapse_runs(docs.limit(0), "doc_id").count() == 0


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_variants_equal_a_plain_comparison(spark):
    draw = random.Random(11)
    texts = []
    for _ in range(60):
        # Few letters, so that many grams are frequent and words have many neighbours.
        word = "".join(draw.choices("abcß", k=draw.randint(6, 9)))
        for _ in range(8):
            at = draw.randint(0, len(word))
            other = word[:at] + draw.choice(["", "a", "é", "b"]) + word[at + draw.randint(0, 1):]
            times = draw.choice([1, 2, 3, 30, 400])
            texts.append(f"{other.replace('a', 'A')}-" * times if draw.random() < 0.5 else f"{other}1{other}, " * times)
    words = Counter(w.replace("A", "a") for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    form, near = {}, {}
    for w in words:
        near[w] = [v for v in words if one_edit_apart(w, v)]
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    docs = spark.createDataFrame([(t, 0) for t in [*texts, None, "", "Ωmega ŁÓDŹ"]], "text string, n int")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(docs).collect()}
    assert got == {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}
    assert any(root(w) != form[w] for w in words if form[w])
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
