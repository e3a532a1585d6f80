"""Delete passages that an earlier document, or an earlier part of the same one, already has.

A line ends at a line break, and also at a full stop or comma followed by a space, so the
same passage is found when it is wrapped differently or starts in the middle of a paragraph.

1. Every line is hashed. Of each two neighbouring pairs of lines the one with the smaller
   hash is selected (winnowing), so any three lines in a row share a fingerprint wherever
   they occur. Runs of fewer lines can only be long enough with a long line: pairs with a
   line of half of ``min_words`` are always selected, and so is a line of ``min_words``.
2. Positions are joined on their fingerprints. Those that occur elsewhere too, and reach
   ``min_words`` together with their neighbours, are searched further.
3. There, matches are extended both ways: each run of lines that just reaches ``min_words``
   is hashed as a whole. Equal hashes are equal runs, so the first one is a real earlier copy
   of all others, however often parts of it occur elsewhere.
4. All runs but the first are deleted. Longer repeats are made up of such runs.

Every deleted line thus equals one further ahead, and the first copy always stays.
Documents are ordered by their key. Rules for odd rows: null and empty texts stay as they
are; a document whose lines are all deleted keeps its row with an empty text; rows that are
equal in key and text count as one document and are cut alike; blank lines are never
compared, and go with the deleted lines around them; a text that is cut loses any U+0001;
very long texts are searched whole; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.store import materialise

_MARK = "\x01"
_BLANK = " \t\r\n\x0b\x0c"
#: A fingerprint with more than this part of all positions is spread over several tasks.
_HOT_PART = 1000
_SPREAD = 64


def split_lines(text: Column) -> Column:
    """The lines of a text, each with its line break or space; joined they give the text."""
    for end in ("\n", ". ", ", "):
        text = F.replace(text, F.lit(end), F.lit(end + _MARK))
    return F.split(text, _MARK)


def _identity(key: str) -> Column:
    return F.xxhash64(F.col(key), F.col("text"))


def _hashed_lines(documents: DataFrame, key: str, min_words: int) -> DataFrame:
    """``doc``, ``order`` and the arrays ``at``, ``hash`` and ``words`` of its lines that are
    not blank. Words are counted up to ``min_words``."""
    def describe(line: Column, i: Column) -> Column:
        spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
        return F.struct(i.alias("at"), F.xxhash64(line).alias("hash"),
                        F.least(spaces + 1, F.lit(min_words)).alias("words"))

    trimmed = F.transform(split_lines(F.col("text")), lambda line: F.btrim(line, F.lit(_BLANK)))
    lines = F.filter(F.transform(trimmed, describe), lambda x: x["hash"] != F.xxhash64(F.lit("")))
    # Stored as columns of their own: looking up one element of lines.words would read them all.
    return materialise(documents.where("text is not null").select(
        _identity(key).alias("doc"), F.col(key).alias("order"), lines.alias("lines"))
        .select("doc", "order", "lines.at", "lines.hash", "lines.words"), "lines")


def _fingerprints(lines: DataFrame, min_words: int) -> DataFrame:
    """``print``, ``doc`` and ``pos`` (the line's number among the compared ones), with the
    words of the line ``before``, the line itself (``own``) and the two lines ``after``."""
    size = F.size("hash")
    pairs = F.when(size > 1, F.zip_with(F.slice("hash", 1, size - 1), F.slice("hash", 2, size - 1),
                                        lambda a, b: F.xxhash64(a, b))).otherwise(F.array().cast("array<bigint>"))
    largest = F.lit(2**63 - 1)

    def words(i: Column) -> Column:
        return F.coalesce(F.get("words", i), F.lit(0))

    def position(value: Column, i: Column) -> Column:
        return F.struct(value.alias("print"), i.alias("pos"), words(i - 1).alias("before"), words(i).alias("own"),
                        (words(i + 1) + words(i + 2)).alias("after"))

    selected = F.transform("pairs", lambda p, i: F.when(
        (p <= F.coalesce(F.get("pairs", i + 1), largest)) | (p <= F.coalesce(F.get("pairs", i - 1), largest))
        | (F.greatest(words(i), words(i + 1)) >= min_words / 2), position(p, i)))
    alone = F.transform("hash", lambda h, i: F.when(words(i) >= min_words, position(h, i)))
    return (lines.withColumn("pairs", pairs)
            .select("doc", F.inline(F.filter(F.concat(selected, alone), lambda x: x.isNotNull()))))


def _join_prints(rows: DataFrame, prints: DataFrame) -> DataFrame:
    """``rows`` (``print``, ``doc``) with the one row of ``prints`` that has their ``print``.

    ``n`` in ``prints`` counts the rows of each. Fewer than ``_HOT_PART`` prints can have more
    than that part of all rows; these few are known to every task, which spreads their rows.
    """
    total = prints.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hot = F.col("n") * _HOT_PART > total
    spread = F.when(hot, F.sequence(F.lit(0), F.lit(_SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return (rows.join(F.broadcast(prints.where(hot).select("print", F.lit(_SPREAD).alias("parts"))), "print", "left")
            .withColumn("part", F.pmod(F.xxhash64("doc"), F.coalesce("parts", F.lit(1))).cast("int"))
            .join(prints.withColumn("part", F.explode(spread)), ["print", "part"]).drop("part", "parts", "n"))


def _stretches(repeated: DataFrame, min_words: int) -> DataFrame:
    """For each ``doc`` the ``stretches`` of lines, ``low`` to ``high``, that can hold a repeated
    run of ``min_words``.

    The ``repeated`` fingerprints of one run lie two lines apart at most, so neighbours that
    reach too few words together are left out.
    """
    ordered = Window.partitionBy("doc").orderBy("pos")
    step = F.col("pos") - F.lag("pos", 1, -9).over(ordered)
    added = F.when(F.col("step") == 0, 0).when(F.col("step") == 1, F.col("own")).otherwise(F.col("before") + F.col("own"))
    return (repeated.withColumn("step", step)
            .withColumn("group", F.sum(F.when(F.col("step") > 2, 1).otherwise(0)).over(ordered))
            .groupBy("doc", "group").agg((F.sum(added) + F.max_by("after", "pos")).alias("reach"),
                                         (F.min("pos") - 1).alias("low"), (F.max("pos") + 2).alias("high"))
            .where(F.col("reach") >= min_words)
            .groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("stretches")))


def _whole_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``print``, ``order``, ``doc``, ``first`` and ``last`` of the runs of lines in ``stretches``
    that reach ``min_words`` and would not without their first or their last line."""
    def part(name: str, x: Column) -> Column:
        return F.slice(name, x["low"] + 1, x["high"] - x["low"] + 1).alias(name)

    inside = F.transform("stretches", lambda x: F.struct(
        F.greatest(x["low"], F.lit(0)).alias("low"), F.least(x["high"], F.size("hash") - 1).alias("high")))
    parts = (lines.withColumn("inside", inside).select("order", "doc", F.inline(F.transform("inside", lambda x: F.struct(
        x["low"].alias("low"), part("hash", x), part("at", x), part("words", x))))))
    # The line of every word: any min_words neighbours span a run.
    line_of = F.flatten(F.transform("words", lambda n, i: F.array_repeat(i, n)))

    def line(word: Column) -> Column:
        return F.get("line_of", word)

    edges = F.filter(F.sequence(F.lit(0), F.size("line_of") - min_words), lambda t: ~(
        line(t).eqNullSafe(line(t - 1)) & line(t + (min_words - 1)).eqNullSafe(line(t + min_words))))
    # Both ends in one number: Spark compares structs pair by pair to make them distinct.
    ends = F.array_distinct(F.transform(edges, lambda t: F.shiftleft(line(t).cast("long"), 32) + line(t + (min_words - 1))))
    runs = F.transform(ends, lambda x: F.struct(F.shiftright(x, 32).cast("int").alias("first"),
                                                x.bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("last")))
    return (parts.withColumn("line_of", line_of).where(F.size("line_of") >= min_words)
            .select("order", "doc", "low", F.inline(F.transform(runs, lambda r: F.struct(
                F.xxhash64(F.slice("hash", r["first"] + 1, r["last"] - r["first"] + 1)).alias("print"),
                r["first"].alias("first"), r["last"].alias("last"),
                F.get("at", r["first"]).alias("first_line"), F.get("at", r["last"]).alias("last_line")))))
            .select("print", "order", "doc", (F.col("low") + F.col("first")).alias("first"),
                    (F.col("low") + F.col("last")).alias("last"), "first_line", "last_line"))


def repeated_runs(documents: DataFrame, key: str = "doc_id", min_words: int = 25) -> DataFrame:
    """Runs of lines to delete: ``doc`` (a hash of key and text), ``first_line`` and
    ``last_line`` as numbered by :func:`split_lines` from 0."""
    lines = _hashed_lines(documents, key, min_words)
    prints = _fingerprints(lines, min_words)
    # Most fingerprints occur once; only the others are worth carrying further.
    shared = materialise(prints.groupBy("print").agg(F.count("*").alias("n")).where("n > 1"), "prints")
    stretches = _stretches(_join_prints(prints, shared), min_words)
    runs = materialise(_whole_runs(lines.join(stretches, "doc"), min_words), "runs")
    position = F.struct("order", "doc", "first")
    earliest = materialise(runs.groupBy("print").agg(
        F.min(position).alias("earliest"), F.count("*").alias("n")).where("n > 1"), "first-runs")
    later = _join_prints(runs, earliest).where(~position.eqNullSafe(F.col("earliest")))
    # Runs that overlap or follow each other are one.
    ordered = Window.partitionBy("doc").orderBy("first", "last")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (later.withColumn("starts", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int"))
            .withColumn("group", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "group").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
            .drop("group"))


def delete_repeated_runs(documents: DataFrame, key: str = "doc_id", min_words: int = 25) -> DataFrame:
    """``documents`` without the repeated runs in ``text``, and ``lines_deleted``.

    Other columns pass through, whatever their names; one named lines_deleted is replaced.
    """
    columns = [c for c in documents.columns if c != "lines_deleted"]
    runs = repeated_runs(documents, key, min_words).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("runs"))
    rows = documents.select(_identity(key).alias("doc"), F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"))
    cut = F.col("runs").isNotNull()

    def kept(first: Column, k: Column) -> Column:
        """The text between the run before and line ``first``."""
        start = F.coalesce(F.get("runs", k - 1)["last_line"] + 1, F.lit(0))
        return F.array_join(F.slice("lines", start + 1, first - start), "")

    ends = F.concat(F.col("runs.first_line"), F.array(F.size("lines")))
    deleted = F.aggregate("runs", F.lit(0), lambda n, run: n + run["last_line"] - run["first_line"] + 1)
    text = F.when(cut, F.array_join(F.transform(ends, kept), "")).otherwise(F.col("row.text"))
    return (rows.join(runs, "doc", "left").withColumn("lines", F.when(cut, split_lines(F.col("row.text"))))
            .select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns),
                    F.when(cut, deleted).otherwise(0).alias("lines_deleted")))
