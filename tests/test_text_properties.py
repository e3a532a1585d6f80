"""Text parsers against plain-Python versions of the same rules, on generated text."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.functions import text as tx


def python_decimal(text):
    """A decimal number written with '.', as Python's float reads it."""
    try:
        return float(text)
    except ValueError:
        return None


def python_money(text):
    """Squad value text in million EUR: '€' removed and trimmed; 'mld' x 1000, else
    'mln' as is, else 0.0; the number uses a decimal comma; None if unreadable."""
    bare = text.replace("€", "").strip()
    for unit, scale in (("mld", 1000.0), ("mln", 1.0)):
        if unit in bare:
            number = python_decimal(bare.replace(unit, "").replace(",", ".").strip())
            return None if number is None else number * scale
    return 0.0


number_text = st.text(alphabet="0123456789.,+-e", min_size=0, max_size=8)
money_text = st.builds(
    lambda lead, num, gap, unit, tail: f"{lead}{num}{gap}{unit}{tail}",
    st.sampled_from(["", " ", "\xa0"]), number_text, st.sampled_from(["", " ", "\xa0"]),
    st.sampled_from(["mln", "mld", "tys.", "", "mln mld"]), st.sampled_from(["", " €", "€", " € "]))


def _spark_values(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return {r.i: r.v for r in df.select("i", expr(F.col("t")).alias("v")).collect()}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.+-eE", min_size=1, max_size=8), min_size=50, max_size=80))
def test_decimal_matches_python_float(spark, texts):
    got = _spark_values(spark, texts, tx.decimal_or_null)
    for i, t in enumerate(texts):
        assert got[i] == python_decimal(t), t


@settings(max_examples=5, deadline=None)
@given(st.lists(money_text, min_size=50, max_size=80))
def test_money_matches_python_rules(spark, texts):
    got = _spark_values(spark, texts, tx.money_millions)
    for i, t in enumerate(texts):
        want = python_money(t)
        assert got[i] == want or (got[i] is not None and want is not None
                                  and abs(got[i] - want) <= 1e-9 * max(1.0, abs(want))), t
