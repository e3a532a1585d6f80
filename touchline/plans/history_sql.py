"""Reference SQL (DuckDB dialect) for the merged-history jobs.

Each constant states what one job returns over tables registered as views under their
own names. Tests run them in DuckDB and compare with the Spark jobs.
"""

DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def pct(col: str) -> str:
    body = f"regexp_replace(rtrim(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '%'), '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({body}, '{DECIMAL_RE}') THEN TRY_CAST({body} AS DOUBLE) END)"


BLOCKS_CTE = """
blocks AS (
  SELECT rid, league, id,
    CASE SUM(CASE WHEN id = 1 THEN 1 ELSE 0 END) OVER (
           PARTITION BY league ORDER BY rid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1
      WHEN 0 THEN '2024/25' WHEN 1 THEN '2023/24' WHEN 2 THEN '2022/23' WHEN 3 THEN '2021/22'
    END AS season
  FROM all_merged_data)"""


def _side(me: str, other: str, flag: int) -> str:
    return f"""
  SELECT m.league, b.season, m.rid, m.{me}_team AS team, {flag} AS is_home,
    CAST(m.{me}_market_value_total_mil_eur AS DOUBLE) AS market_value_mil,
    CAST(m.{me}_avg_age AS DOUBLE) AS avg_age,
    m.{me}_score AS score, m.{other}_score AS score_against,
    m.xg_{me} AS xg, m.xg_{other} AS xg_against,
    {pct('m.possession_' + me)} AS possession, {pct('m.possession_' + other)} AS possession_against,
    m.corners_{me} AS corners, m.corners_{other} AS corners_against,
    m.yellow_cards_{me} AS yellow_cards, m.yellow_cards_{other} AS yellow_cards_against
  FROM all_merged_data m JOIN blocks b ON m.rid = b.rid
  WHERE b.season IS NOT NULL"""


TEAM_MATCHES_CTE = BLOCKS_CTE + f""",
tm0 AS ({_side('home', 'away', 1)}
  UNION ALL {_side('away', 'home', 0)}),
tm AS (
  SELECT league, season, rid, team, CAST(is_home AS INTEGER) AS is_home, market_value_mil, avg_age,
    CAST(score AS INTEGER) AS score, CAST(score_against AS INTEGER) AS score_against,
    xg, xg_against, possession, possession_against,
    CAST(corners AS INTEGER) AS corners, CAST(corners_against AS INTEGER) AS corners_against,
    CAST(yellow_cards AS INTEGER) AS yellow_cards,
    CAST(yellow_cards_against AS INTEGER) AS yellow_cards_against,
    CAST(row_number() OVER (PARTITION BY league, season, team ORDER BY is_home DESC, rid) AS BIGINT)
      AS match_no
  FROM tm0)"""

POINTS_CTE = TEAM_MATCHES_CTE + """,
pts AS (
  SELECT league, season, team,
    CAST(COUNT(*) AS BIGINT) AS matches,
    CAST(COUNT(CASE WHEN score > score_against THEN 1 END) AS BIGINT) AS wins,
    CAST(COUNT(CASE WHEN score = score_against THEN 1 END) AS BIGINT) AS draws,
    CAST(3 * COUNT(CASE WHEN score > score_against THEN 1 END)
         + COUNT(CASE WHEN score = score_against THEN 1 END) AS BIGINT) AS points_total,
    CAST(SUM(score) AS BIGINT) AS goals_for,
    CAST(SUM(score_against) AS BIGINT) AS goals_against
  FROM tm GROUP BY league, season, team)"""


def _next(season: str) -> str:
    y = f"CAST(substr({season}, 1, 4) AS INTEGER)"
    return f"printf('%d/%02d', {y} + 1, ({y} + 2) % 100)"


TIERS_CTE = POINTS_CTE + f""",
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY league, season
                                    ORDER BY points_total DESC, team ASC) AS INTEGER) AS rank
  FROM pts),
ratings AS (
  SELECT league, {_next('season')} AS season, team, rank AS prev_rank,
    CAST(2000 - 25 * (rank - 1) AS INTEGER) AS elo_start
  FROM ranked),
tiers AS (
  SELECT r.league, r.season, r.team, r.points_total, r.rank,
    CAST(CASE WHEN r.rank <= 5 THEN 0 WHEN r.rank >= 18 THEN 2 ELSE 1 END AS INTEGER) AS tier,
    g.elo_start
  FROM ranked r LEFT JOIN ratings g
    ON g.league = r.league AND g.season = r.season AND g.team = r.team)"""

PROFILE_CTE = TIERS_CTE + """,
last3 AS (
  SELECT league, season, team, AVG(market_value_mil) AS market_value_mil, AVG(avg_age) AS avg_age,
    CAST(COUNT(*) AS BIGINT) AS n_rows
  FROM (SELECT *, MAX(match_no) OVER (PARTITION BY league, season, team) AS mx FROM tm)
  WHERE match_no > mx - 3
  GROUP BY league, season, team),
pre AS (
  SELECT p.league, p.season, p.team, p.market_value_mil, p.avg_age,
    CAST(g.elo_start AS INTEGER) AS elo_start, CAST(t.tier AS INTEGER) AS target
  FROM last3 p
  LEFT JOIN ratings g ON g.league = p.league AND g.season = p.season AND g.team = p.team
  LEFT JOIN tiers t ON t.league = p.league AND t.season = p.season AND t.team = p.team)"""

FORM_CTE = PROFILE_CTE + """,
form AS (
  SELECT t.league, t.season, t.team, CAST(c.cutoff AS INTEGER) AS cutoff,
    CAST(SUM(CASE WHEN t.match_no > LEAST(c.cutoff, t.n) - 5 THEN t.points ELSE 0 END) AS BIGINT) AS form5,
    CAST(SUM(CASE WHEN t.match_no > LEAST(c.cutoff, t.n) - 10 THEN t.points ELSE 0 END) AS BIGINT) AS form10,
    AVG(t.xg - t.xg_against) AS xg_diff_mean
  FROM (SELECT *, MAX(match_no) OVER (PARTITION BY league, season, team) AS n,
          CASE WHEN score > score_against THEN 3 WHEN score = score_against THEN 1 ELSE 0 END AS points
        FROM tm) t
  JOIN (VALUES (5), (10), (15), (20), (25), (30)) c(cutoff) ON t.match_no <= c.cutoff
  GROUP BY t.league, t.season, t.team, c.cutoff)"""

SEASON_BLOCKS_SQL = "WITH " + BLOCKS_CTE + "\nSELECT rid, league, id, season FROM blocks"

POSSESSION_NUMERIC_SQL = f"""
SELECT rid, {pct('possession_home')} AS possession_home, {pct('possession_away')} AS possession_away
FROM all_merged_data"""

TEAM_MATCHES_SQL = "WITH " + TEAM_MATCHES_CTE + "\nSELECT * FROM tm"

SEASON_POINTS_SQL = "WITH " + POINTS_CTE + "\nSELECT * FROM pts"

SEASON_TIER_RATINGS_SQL = "WITH " + TIERS_CTE + "\nSELECT * FROM tiers"

STARTING_RATINGS_SQL = "WITH " + TIERS_CTE + "\nSELECT * FROM ratings"

SQUAD_PROFILE_LAST3_SQL = "WITH " + PROFILE_CTE + "\nSELECT * FROM last3"

PRESEASON_FEATURES_SQL = "WITH " + PROFILE_CTE + "\nSELECT * FROM pre"

ROLLING_FORM_SQL = "WITH " + FORM_CTE + "\nSELECT * FROM form"

ROLLING_TRAINING_TABLE_SQL = "WITH " + FORM_CTE + """
SELECT f.*, p.market_value_mil, p.avg_age, p.elo_start, p.target
FROM form f LEFT JOIN pre p ON p.league = f.league AND p.season = f.season AND p.team = f.team"""

TEAM_PRIOR_TIER_RATES_SQL = "WITH " + TIERS_CTE + """
SELECT league, season, team, CAST(k AS BIGINT) AS prior_seasons,
  (c0 + 1.0 / 3.0) / (k + 1.0) AS rate_top,
  (c1 + 1.0 / 3.0) / (k + 1.0) AS rate_mid,
  (c2 + 1.0 / 3.0) / (k + 1.0) AS rate_releg
FROM (
  SELECT league, season, team,
    COUNT(*) OVER w AS k,
    COUNT(CASE WHEN tier = 0 THEN 1 END) OVER w AS c0,
    COUNT(CASE WHEN tier = 1 THEN 1 END) OVER w AS c1,
    COUNT(CASE WHEN tier = 2 THEN 1 END) OVER w AS c2
  FROM tiers
  WINDOW w AS (PARTITION BY league, team ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

TEAM_MATCH_COUNTS_SQL = "WITH " + TEAM_MATCHES_CTE + """
SELECT league, season, team, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(CASE WHEN is_home = 1 THEN 1 END) AS BIGINT) AS home_rows,
  CAST(COUNT(CASE WHEN is_home = 0 THEN 1 END) AS BIGINT) AS away_rows
FROM tm GROUP BY league, season, team"""

HOME_PROFILES_SQL = """
SELECT league, team_name_home, points_home,
  AVG(CAST(xg_home AS DOUBLE)) AS xg_home,
  AVG(CAST(total_shots_home AS DOUBLE)) AS total_shots_home,
  AVG(CAST(corners_home AS DOUBLE)) AS corners_home,
  AVG(CAST(yellow_cards_home AS DOUBLE)) AS yellow_cards_home,
  AVG(CAST(home_market_value_avg_mil_eur AS DOUBLE)) AS home_market_value_avg_mil_eur,
  AVG(CAST(home_avg_age AS DOUBLE)) AS home_avg_age,
  CAST(MAX(goal_difference_home) AS INTEGER) AS goal_difference_home,
  CAST(MAX(rank_home) AS INTEGER) AS rank_home
FROM all_merged_data
WHERE xg_home IS NOT NULL AND NOT isnan(xg_home)
  AND total_shots_home IS NOT NULL AND corners_home IS NOT NULL AND yellow_cards_home IS NOT NULL
  AND home_market_value_avg_mil_eur IS NOT NULL AND NOT isnan(home_market_value_avg_mil_eur)
  AND home_avg_age IS NOT NULL AND NOT isnan(home_avg_age)
  AND goal_difference_home IS NOT NULL AND points_home IS NOT NULL AND rank_home IS NOT NULL
  AND team_name_home IS NOT NULL
GROUP BY league, team_name_home, points_home"""
