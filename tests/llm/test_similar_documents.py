"""Near copies, repeated passages and benchmark leaks on made-up texts."""

import random

import corpus_pipeline
from touchline.llm import decontaminate, line_dedup, shingle_join
from touchline.llm.components import connected_components


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]


def test_components_of_chain_star_and_cycle(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(201, 202), (202, 203), (203, 201), (300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 21)} | {100 + i: 100 for i in range(1, 30)} | {202: 201, 203: 201}
    assert found == want


def brute_groups(texts):
    sets = {}
    for doc, text in texts:
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 4 * common >= 3 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a] = group[b]
                    changed = True
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two")]
    doc = 6
    for size in (5, 6, 7, 8, 9, 10, 12, 13, 14, 20, 60, 200):
        first = words(rng, size)
        for _ in range(8):
            copy = list(first)
            for _ in range(rng.randint(0, max(1, size // 30))):
                copy[rng.choice([0, -1, rng.randrange(size)])] = "changed"
            cut = rng.randint(0, 2)
            texts.append((doc, " ".join(copy[:size - cut] if size > 6 else copy)))
            doc += 1
    found = shingle_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc: (r.size, r.component) for r in found} == brute_groups(texts)


def test_document_delivered_twice_is_kept_once(spark):
    rng = random.Random(14)
    copied, other = " ".join(words(rng, 40)), " ".join(words(rng, 40))
    docs = spark.createDataFrame([(1, copied), (1, copied), (2, copied), (3, other)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(tuple(r) for r in kept) == [(1, copied), (3, other)]


def test_overlap_bounds():
    for a in range(1, 40):
        for b in range(a, 40):
            shared = shingle_join.least_overlap(a, b)
            assert 4 * shared >= 3 * (a + b - shared) and 4 * (shared - 1) < 3 * (a + b - shared + 1)


def test_repeated_passage_stays_once_and_other_text_is_untouched(spark):
    rng = random.Random(5)
    passage = ". ".join(" ".join(words(rng, 9)) for _ in range(8)) + ". "
    own = [". ".join(" ".join(words(rng, 9)) for _ in range(4)) + ".\n\n" for _ in range(6)]
    short = " ".join(words(rng, 12)) + ".\n"
    docs = [(1, own[0] + short, "x"), (2, own[1] + passage + own[2], "x"), (3, own[3] + "joined " + passage, "x"),
            (4, passage.strip(), "x"), (5, short + own[4], None), (6, None, "x"), (7, "", "x"), (7, "", "x"),
            (8, "la la\n" * 100, "x")]
    got = {r.doc_id: r for r in line_dedup.delete_repeated_runs(
        spark.createDataFrame(docs, "doc_id long, text string, lines_deleted string")).collect()}
    for doc in (1, 2, 5, 6, 7):
        assert got[doc].text == dict((d, t) for d, t, _ in docs)[doc] and got[doc].lines_deleted == 0
    # The first sentence of the passage is part of a longer line there, so it stays.
    assert got[3].text.startswith(own[3] + "joined ") and len(got[3].text.split()) == 36 + 1 + 9
    assert got[4].text == "" and got[4].lines_deleted == 8
    assert 0 < len(got[8].text.split()) < 10


def test_long_repeat_is_deleted_though_its_lines_occur_earlier_in_short_runs(spark):
    rng = random.Random(13)
    own = ["\n".join(" ".join(words(rng, 9)) for _ in range(3)) + "\n" for _ in range(5)]
    passage = [" ".join(words(rng, 6)) + "\n" for _ in range(8)]
    # Every two neighbouring lines of the passage stand alone in an earlier document.
    docs = [(i, own[0][:i] + f"\n{i}\n" + "".join(passage[i:i + 2])) for i in range(7)]
    docs += [(10, own[1] + "".join(passage)), (11, own[2] + "".join(passage) + own[3]), (12, "la\n" * 9), (13, "la\n" * 99)]
    got = {r.doc_id: r.text for r in line_dedup.delete_repeated_runs(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[11] == own[2] + own[3] and len(got[13].split()) < 25
    assert all(got[doc] == text for doc, text in docs if doc not in (11, 13))


def without_repeats(texts, min_words):
    """Every run of lines of ``min_words`` is looked up among all runs before it."""
    seen, kept = set(), {}
    for doc, text in texts:
        lines = text.splitlines(keepends=True)
        at = [i for i, line in enumerate(lines) if line.strip()]
        deleted = set()
        for first in range(len(at)):
            for last in range(first, len(at)):
                run = tuple(lines[i].strip() for i in at[first:last + 1])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in seen:
                        deleted.update(range(first, last + 1))
                    seen.add(run)
        gone = {at[i] for i in deleted} | {
            i for k in deleted if k + 1 in deleted for i in range(at[k], at[k + 1])}
        kept[doc] = "".join(line for i, line in enumerate(lines) if i not in gone), len(gone)
    return kept


def test_deleted_lines_equal_brute_force(spark):
    rng = random.Random(21)
    # Made-up lines, few enough to repeat in runs of every length.
    usual = [" ".join(words(rng, n)) + "\n" for n in (1, 1, 1, 2, 2, 3, 4, 6, 9)] + ["\n"]
    texts = []
    for doc in range(150):
        lines = [rng.choice(usual) if rng.random() < 0.8 else f"{rng.random()}\n" for _ in range(rng.randint(1, 25))]
        if doc % 3 == 0 and texts:
            lines[2:2] = rng.choice(texts)[1].splitlines(keepends=True)[1:12]
        texts.append((doc, "".join(lines)))
    found = line_dedup.delete_repeated_runs(spark.createDataFrame(texts, "doc_id long, text string"), min_words=8).collect()
    assert {r.doc_id: (r.text, r.lines_deleted) for r in found} == without_repeats(texts, 8)


def test_very_long_text_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, doc int, runs int, lines int, `row` int, `a.b` int"
    long = "".join(f"line {i} of a very long text\n" for i in range(20_000))
    docs = spark.createDataFrame([(1, long, 1, 2, 3, 4, 5), (2, "own words\n" + long, 1, 2, 3, 4, None)], schema)
    found = {r.doc_id: r for r in line_dedup.delete_repeated_runs(docs).collect()}
    assert tuple(found[1]) == (1, long, 1, 2, 3, 4, 5, 0)
    assert tuple(found[2]) == (2, "own words\n", 1, 2, 3, 4, None, 20_000)
    empty = line_dedup.delete_repeated_runs(spark.createDataFrame([], schema))
    assert empty.columns == docs.columns + ["lines_deleted"] and empty.count() == 0


def test_leaks_verbatim_and_reworded(spark):
    rng = random.Random(7)
    items = [(i, " ".join(words(rng, 30))) for i in range(5)] + [(5, None), (6, "too short"), (7, " ".join(words(rng, 150)))]
    text = dict(items)
    reworded = text[1].split()
    for i in (2, 8, 14, 20):
        reworded[i:i + 2] = ["other", "words", "here"]
    unanswered = text[2].split()[:20]
    filler = [" ".join(words(rng, 80)) for _ in range(40)]
    docs = [(100 + i, f) for i, f in enumerate(filler)] + [
        (1, f"{filler[0]} {text[0].upper()} {filler[1]}"), (2, f"{filler[2]} {' '.join(reworded)} {filler[3]}"),
        (3, f"{filler[4]} {' '.join(unanswered)} {filler[5]}"), (4, None), (5, ""), (6, text[7])]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (6, 7)}


def leaks_of(spark, docs, items):
    found = decontaminate.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_item_in_a_third_of_all_documents_is_found_in_each(spark):
    rng = random.Random(11)
    item = " ".join(words(rng, 30))
    docs = [" ".join(words(rng, 40) + [item] * (i % 3 == 0) + words(rng, 40)) for i in range(300)]
    assert leaks_of(spark, docs, [(0, item)]) == {(i, 0) for i in range(0, 300, 3)}


def test_short_item_of_usual_words_is_found_among_rare_words(spark):
    rng = random.Random(12)
    item = words(rng, 8)
    docs = [" ".join(words(rng, 60) + item[i % 16:i % 16 + 1]) for i in range(400)]
    docs.append(" ".join(words(rng, 50) + item + words(rng, 50)))
    assert leaks_of(spark, docs, [(0, " ".join(item))]) == {(400, 0)}


def test_no_benchmark_no_leaks(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
