import random

import pytest
from pyspark.sql import functions as F

from touchline.functions import text as tx


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("1,25 mld €", 1250.0), ("35,50 mln €", 35.5), ("800 tys. €", 0.0), ("-", 0.0), ("", 0.0),
    ("1.234,5 mln €", None), (" 12,50\xa0mln € ", 12.5), ("x mln €", None)])
def test_money_millions(spark, text, expected):
    assert _one(spark, tx.money_millions, text) == expected


@pytest.mark.parametrize("text,expected", [("26,4", 26.4), ("-", None), ("27", 27.0), ("2,6,4", None)])
def test_decimal_comma(spark, text, expected):
    assert _one(spark, tx.decimal_comma, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("55%", 55.0), ("0%", 0.0), ("nan", None), ("", None), (None, None), ("55", 55.0), ("1.5d%", None)])
def test_percent_number(spark, text, expected):
    assert _one(spark, tx.percent_number, text) == expected


@pytest.mark.parametrize("text,expected", [("3", 3), ("+3", 3), ("-2", -2), ("3.0", None),
                                           ("99999999999", None), ("", None)])
def test_int_or_null(spark, text, expected):
    assert _one(spark, tx.int_or_null, text) == expected


@pytest.mark.parametrize("text,expected", [("1.5", 1.5), ("1,5", None), (".5", 0.5), ("1.5d", None),
                                           ("2e1", 20.0)])
def test_decimal_or_null(spark, text, expected):
    assert _one(spark, tx.decimal_or_null, text) == expected


def test_seasons_and_match_ids(spark):
    assert _one(spark, tx.next_season, "2024/25") == "2025/26"
    assert _one(spark, tx.next_season, "2099/00") == "2100/01"
    assert _one(spark, tx.previous_season, "2022/23") == "2021/22"
    assert _one(spark, tx.link_match_id, "https://example.com/m/AbC/#/x") == "AbC"
    assert _one(spark, tx.link_match_id, "a/b") is None
    assert _one(spark, tx.stats_match_id,
                "https://s.test/mecz/pilka-nozna/XyZ9/#/szczegoly-meczu/statystyki-meczu/0") == "XyZ9"
    assert _one(spark, tx.ustrip, "\xa0\t ab c  ") == "ab c"


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def _skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rng.random() < 0.5 else rng.randint(1, 20)
        rows.append((key, i * 3 + rng.randint(0, 2), rng.randint(-50, 50), rng.random() < 0.1))
    rows.append((None, 5, 1, True))
    return rows
