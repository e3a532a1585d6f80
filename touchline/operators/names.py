"""Match the club names of the squad-value site with those of the results site."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = ["league", "season"]
UNKNOWN = "UNKNOWN"


def plain_form(name: str) -> str:
    """A name without case, accents, founding year and word order."""
    letters = unicodedata.normalize("NFD", name.lower().replace("ł", "l"))
    bare = "".join(c for c in letters if not unicodedata.combining(c))
    words = [w for w in re.split(r"[\W_]+", bare) if w]
    if words and re.fullmatch(r"[0-9]{4}", words[-1]):
        words.pop()
    return " ".join(sorted(words))


def _with_form(names: DataFrame) -> DataFrame:
    def add(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(plain_form)

    return names.withColumn("form", F.pandas_udf(add, "string")("name"))


def team_name_aliases(matches: DataFrame, values: DataFrame) -> DataFrame:
    """For every squad-value name of a league season the club's name in ``matches``, if any.

    Identical names come first; of the others, two pair up if each is the only one left on
    its side with its plain form.
    """
    theirs = values.select(*SEASON, F.col("team").alias("name")).distinct()
    ours = matches.select(*SEASON, F.explode(F.array("home_team", "away_team")).alias("name")).distinct()
    both = [*SEASON, "name"]
    known = theirs.filter(F.col("name") != UNKNOWN)
    same = known.join(ours, both, "left_semi")

    def alone(names: DataFrame, alias: str) -> DataFrame:
        return (_with_form(names.join(same, both, "left_anti")).filter("form != ''")
                .groupBy(*SEASON, "form").agg(F.count("*").alias("n"), F.first("name").alias(alias))
                .filter("n = 1").drop("n"))

    pairs = alone(known, "value_name").join(alone(ours, "team"), [*SEASON, "form"]).drop("form")
    found = (same.select(*SEASON, F.col("name").alias("value_name"), F.col("name").alias("team"), F.lit(True).alias("identical"))
             .unionByName(pairs.withColumn("identical", F.lit(False))))
    return theirs.withColumnRenamed("name", "value_name").join(found, [*SEASON, "value_name"], "left").select(
        *SEASON, "value_name", "team", "identical")
