"""The Spark steps after HTML extraction, re-derived in DuckDB SQL from the extracted
raw rows of the real page tables, must give the same rows."""

import os

import duckdb
import pytest

from tests.oracle import normalized
from touchline.operators import pages as pg
from touchline.sources.tables import read_table

WANTED = [(label, stem) for label, stem in pg.WANTED_STATS]

PIVOT_SQL = "SELECT page_id, " + ", ".join(
    f"arg_max(home_value, pos) FILTER (WHERE label = '{label}') AS {stem}_home, "
    f"arg_max(away_value, pos) FILTER (WHERE label = '{label}') AS {stem}_away"
    for label, stem in WANTED) + " FROM blocks GROUP BY page_id"

CURRENT_TABLE_SQL = """
WITH newest AS (
  SELECT league, season, page_id, fetched_at AS as_of FROM (
    SELECT league, season, page_id, fetched_at,
      row_number() OVER (PARTITION BY league, season ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM rpm) WHERE rn = 1),
one AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.page_id, r.match_id ORDER BY r.pos) AS rn
    FROM rpm r JOIN newest n ON n.page_id = r.page_id) WHERE rn = 1),
sides AS (
  SELECT league, season, home_team AS team, home_score AS gf, away_score AS ga FROM one
  UNION ALL SELECT league, season, away_team, away_score, home_score FROM one),
t AS (
  SELECT league, season, team, COUNT(*) AS played, COUNT(CASE WHEN gf > ga THEN 1 END) AS wins,
    COUNT(CASE WHEN gf = ga THEN 1 END) AS draws, COUNT(CASE WHEN gf < ga THEN 1 END) AS losses,
    SUM(gf) AS goals_for, SUM(ga) AS goals_against
  FROM sides GROUP BY league, season, team)
SELECT t.league, t.season, t.team, t.played, t.wins, t.draws, t.losses, t.goals_for, t.goals_against,
  3 * t.wins + t.draws AS points,
  row_number() OVER (PARTITION BY t.league, t.season ORDER BY 3 * t.wins + t.draws DESC,
                     t.goals_for - t.goals_against DESC, t.goals_for DESC, t.team) AS rank,
  n.as_of
FROM t JOIN newest n ON n.league = t.league AND n.season = t.season"""

URLS_SQL = f"""
WITH listed AS (SELECT DISTINCT league, season, match_id FROM rpm WHERE match_id IS NOT NULL),
fetched AS (SELECT league, url, COUNT(DISTINCT page_id) AS pages FROM web_pages WHERE kind = 'stats'
            GROUP BY league, url)
SELECT l.league, l.season, l.match_id,
  '{pg.STATS_URL_PREFIX}' || l.match_id || '{pg.STATS_URL_SUFFIX}' AS stats_url,
  COALESCE(f.pages, 0) AS pages, COALESCE(f.pages, 0) > 0 AS fetched
FROM listed l LEFT JOIN fetched f
  ON f.league = l.league AND f.url = '{pg.STATS_URL_PREFIX}' || l.match_id || '{pg.STATS_URL_SUFFIX}'"""

DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _money(col):
    bare = f"trim(replace({col}, '€', ''))"

    def number(unit):
        text = f"trim(replace(replace({bare}, '{unit}', ''), ',', '.'))"
        return f"CASE WHEN regexp_matches({text}, '{DECIMAL}') THEN CAST({text} AS DOUBLE) END"

    return (f"CASE WHEN contains({bare}, 'mld') THEN ({number('mld')}) * 1000 "
            f"WHEN contains({bare}, 'mln') THEN {number('mln')} ELSE 0.0 END")


AGE = "CASE WHEN regexp_matches(trim(replace(age_text, ',', '.')), '" + DECIMAL + \
      "') THEN CAST(trim(replace(age_text, ',', '.')) AS DOUBLE) END"
VALUES_SQL = f"""
SELECT page_id, pos, team, {AGE} AS avg_age, {_money('avg_value_text')} AS market_value_avg_mil_eur,
  {_money('total_value_text')} AS market_value_total_mil_eur
FROM mv"""


def _duck(spark, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in tables.items():
        pdf = df.toPandas()
        con.register(f"{name}_pdf", pdf)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_pdf")
    return con


def _same(spark_rows, duck_rows):
    assert normalized(spark_rows) == normalized(duck_rows)


@pytest.fixture(params=["odd", "sf0.01"])
def pages(request, spark, data_dir):
    return read_table(spark, os.path.join(data_dir, request.param), "web_pages")


def test_pivot_from_blocks(spark, pages):
    blocks = pg.stat_blocks(pages)
    con = _duck(spark, {"blocks": blocks})
    cols = ["page_id"] + [c for _, s in WANTED for c in (f"{s}_home", f"{s}_away")]
    got = pg.match_stat_pivot(pages).join(blocks.select("page_id").distinct(), "page_id", "left_semi")
    _same([tuple(r) for r in got.select(*cols).collect()], con.execute(PIVOT_SQL).fetchall())


def test_current_table_and_urls_from_results(spark, pages):
    rpm = pg.results_page_matches(pages)
    con = _duck(spark, {"rpm": rpm, "web_pages": pages.select("page_id", "league", "kind", "url")})
    _same([tuple(r) for r in pg.current_season_table(rpm).collect()], con.execute(CURRENT_TABLE_SQL).fetchall())
    _same([tuple(r) for r in pg.match_stats_urls(rpm, pages).collect()], con.execute(URLS_SQL).fetchall())


def test_values_typing_from_rows(spark, pages):
    mv = pg.market_value_page_rows(pages)
    con = _duck(spark, {"mv": mv})
    want = con.execute(VALUES_SQL).fetchall()
    good = [r for r in want if None not in r[3:]]
    got = pg.parsed_market_values(pages).select(
        "page_id", "pos", "team", "avg_age", "market_value_avg_mil_eur", "market_value_total_mil_eur")
    _same([tuple(r) for r in got.collect()], good)
    rejected = {(r[0], r[1]) for r in want if None in r[3:]}
    assert {(r.page_id, r.pos) for r in pg.market_value_rejects(pages).collect()} == rejected
