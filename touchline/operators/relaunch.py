"""Statistics pages whose class names are not known: the names are learned from the data.

The site generates class names anew with every release, while the labels and the values of a match stay.
A class is a label if its elements show labels that are known; it holds the home value if, next to a
known label, its text equals the home value stored for that match more often than the away value.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.html import Node
from touchline.functions.text import stats_match_id
from touchline.operators.extract import PAGE_SPEC, STAT_BLOCK, extract_stats_with
from touchline.operators.pages import MATCH_KEY, META, WANTED_STATS, latest_order
from touchline.sources.schemas import struct

# Ship the functions below to Python workers by value: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_TYPE = T.ArrayType(T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("part", T.IntegerType()),
    T.StructField("class_name", T.StringType()), T.StructField("text", T.StringType())]))
PARTS_SCHEMA = T.StructType(struct(PAGE_SPEC).fields + [T.StructField("parts", PART_TYPE)])
ROLES = ("label", "home_value", "away_value")


def block_parts(root: Node) -> dict:
    """Every element with a class inside the statistics blocks: its block, its place there, and its text."""
    parts = []
    for pos, block in enumerate(root.find_all(attr=STAT_BLOCK), start=1):
        for part, node in enumerate(block.elements()):
            if node.classes:
                text = node.text()
                parts += [{"pos": pos, "part": part, "class_name": c, "text": text} for c in sorted(node.classes)]
    return {"parts": parts}


def stat_page_parts(pages: DataFrame) -> DataFrame:
    """The parts of all statistics blocks, each page once."""
    parsed = extract_stats_with(pages, block_parts, PARTS_SCHEMA, {"parts": []})
    return (parsed.select(*META, stats_match_id(F.col("url")).alias("match_id"), F.inline("parts"))
            .dropDuplicates(["page_id", "pos", "part", "class_name"]))


def known_values(pivot: DataFrame) -> DataFrame:
    """Home and away text of each wanted label from a match's latest statistics page."""
    latest = pivot.groupBy(*MATCH_KEY).agg(
        F.max_by(F.struct(*[c for c in pivot.columns if c not in MATCH_KEY]), latest_order()).alias("_r"))
    values = F.array(*[F.struct(F.lit(label).alias("label"), F.col(f"_r.{stem}_home").alias("home"),
                                F.col(f"_r.{stem}_away").alias("away")) for label, stem in WANTED_STATS])
    return latest.select("league", "match_id", F.inline(values)).filter("home IS NOT NULL AND away IS NOT NULL")


def learn_classes(parts: DataFrame, pivot: DataFrame) -> DataFrame:
    """The role of each class name, with what speaks for it; names without a clear role are left out.

    In blocks with a known label, a label class shows known labels more often than anything else. A
    class on several parts of a block tells none of them apart, so such parts don't count for values.
    """
    wanted = F.col("text").isin([label for label, _ in WANTED_STATS])
    in_block = ["page_id", "pos"]
    labelled = parts.filter(wanted).groupBy(*in_block).agg(F.min_by("text", "part").alias("label"))
    beside = parts.join(labelled, in_block)
    labels = (beside.groupBy("class_name").agg(F.count(F.when(wanted, 1)).alias("agree"),
                                               F.count(F.when(~wanted, 1)).alias("against"))
              .filter("agree > against").select("class_name", F.lit("label").alias("role"), "agree", "against"))
    alone = (beside.groupBy("league", "match_id", *in_block, "label", "class_name")
             .agg(F.count(F.lit(1)).alias("parts"), F.first("text").alias("text")).filter("parts = 1"))
    values = (alone.join(known_values(pivot), ["league", "match_id", "label"])
              .groupBy("class_name").agg(F.count(F.when(F.col("text") == F.col("home"), 1)).alias("home"),
                                         F.count(F.when(F.col("text") == F.col("away"), 1)).alias("away"))
              .join(labels, "class_name", "left_anti").filter("home != away")
              .select("class_name", F.when(F.col("home") > F.col("away"), "home_value").otherwise("away_value").alias("role"),
                      F.greatest("home", "away").alias("agree"), F.least("home", "away").alias("against")))
    return labels.unionByName(values)


def blocks_by_role(parts: DataFrame, classes: DataFrame) -> DataFrame:
    """Statistics blocks with a label and both values, as learned ``classes`` tell them apart."""
    def first(role: str):
        own = F.col("role") == role
        return F.min_by(F.when(own, F.col("text")), F.when(own, F.col("part"))).alias(role)

    keys = [*META, "match_id", "pos"]
    blocks = parts.join(classes.select("class_name", "role"), "class_name").groupBy(*keys).agg(*[first(r) for r in ROLES])
    return (blocks.filter(" AND ".join(f"{r} IS NOT NULL" for r in ROLES))
            .select("page_id", "league", "season", "match_id", "fetched_at", "pos", *ROLES))


def pages_without_rows(parts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pages that have statistics blocks but gave no row."""
    return (parts.groupBy(*META, "match_id").agg(F.count_distinct("pos").alias("blocks"))
            .join(blocks.select("page_id").distinct(), "page_id", "left_anti"))
