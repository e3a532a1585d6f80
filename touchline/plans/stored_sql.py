"""Reference SQL (DuckDB dialect) for the jobs over the stored source tables."""

MATCH_COLS = (
    "rid, league, season, id, match_id, home_team, away_team, home_score, away_score, "
    "xg_home, xg_away, possession_home, possession_away, total_shots_home, total_shots_away, "
    "shots_on_target_home, shots_on_target_away, big_chances_home, big_chances_away, "
    "corners_home, corners_away, yellow_cards_home, yellow_cards_away, loaded_at")

DEDUP_CTE = f"""
dedup AS (
  SELECT {MATCH_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY league, season, match_id ORDER BY rid) AS rn
    FROM match_stats) WHERE rn = 1)"""

TABLES_CTE = DEDUP_CTE + """,
sides AS (
  SELECT league, season, home_team AS team, home_score AS gf, away_score AS ga FROM dedup
  UNION ALL
  SELECT league, season, away_team, away_score, home_score FROM dedup),
lt0 AS (
  SELECT league, season, team, CAST(COUNT(*) AS BIGINT) AS played,
    CAST(COUNT(CASE WHEN gf > ga THEN 1 END) AS BIGINT) AS wins,
    CAST(COUNT(CASE WHEN gf = ga THEN 1 END) AS BIGINT) AS draws,
    CAST(COUNT(CASE WHEN gf < ga THEN 1 END) AS BIGINT) AS losses,
    CAST(SUM(gf) AS BIGINT) AS goals_for, CAST(SUM(ga) AS BIGINT) AS goals_against
  FROM sides GROUP BY league, season, team),
lt AS (
  SELECT league, season, team, played, wins, draws, losses, goals_for, goals_against,
    goals_for - goals_against AS goal_difference, 3 * wins + draws AS points,
    CAST(row_number() OVER (PARTITION BY league, season ORDER BY 3 * wins + draws DESC,
         goals_for - goals_against DESC, goals_for DESC, team ASC) AS INTEGER) AS rank
  FROM lt0)"""

SITE_CTE = """
site AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league, season, team_name
                                 ORDER BY matches_played DESC, points DESC, rank ASC) AS rn
    FROM standings) WHERE rn = 1)"""

DEDUP_MATCH_STATS_SQL = "WITH " + DEDUP_CTE + "\nSELECT * FROM dedup"

REPEATED_MATCH_ROWS_SQL = """
SELECT league, season, match_id, CAST(COUNT(*) AS BIGINT) AS copies,
  MIN(rid) AS first_rid, MAX(rid) AS last_rid,
  MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
  COUNT(DISTINCT (home_team, away_team, home_score, away_score, xg_home, xg_away,
    possession_home, possession_away, total_shots_home, total_shots_away,
    shots_on_target_home, shots_on_target_away, big_chances_home, big_chances_away,
    corners_home, corners_away, yellow_cards_home, yellow_cards_away)) > 1 AS differ
FROM match_stats GROUP BY league, season, match_id HAVING COUNT(*) > 1"""

STACKED_SEASONS_SQL = """
SELECT league,
  CAST(row_number() OVER (PARTITION BY league ORDER BY season DESC, id, rid) AS BIGINT) AS stacked_rid,
  rid, season, id
FROM match_stats"""

SEASON_COVERAGE_SQL = """
WITH names AS (
  SELECT league, season, home_team AS name FROM match_stats
  UNION SELECT league, season, away_team FROM match_stats),
t AS (SELECT league, season, CAST(COUNT(*) AS BIGINT) AS teams FROM names GROUP BY league, season),
m AS (
  SELECT league, season, CAST(COUNT(DISTINCT match_id) AS BIGINT) AS matches,
    CAST(COUNT(*) AS BIGINT) AS rows,
    CAST(COUNT(DISTINCT CAST(loaded_at AS DATE)) AS BIGINT) AS loads
  FROM match_stats GROUP BY league, season)
SELECT m.league, m.season, t.teams, m.matches, t.teams * (t.teams - 1) AS expected,
  t.teams * (t.teams - 1) - m.matches AS missing, m.rows, m.rows - m.matches AS extra_copies, m.loads
FROM m JOIN t USING (league, season)"""

LEAGUE_TABLES_FROM_MATCHES_SQL = "WITH " + TABLES_CTE + "\nSELECT * FROM lt"

TYPED_STANDINGS_SQL = """
SELECT league, season, rank, team_name, matches_played, wins, draws, losses,
  goals_for AS goals_raw,
  CASE WHEN regexp_matches(trim(goals_for), '^([0-9]+):([0-9]+)$')
       THEN TRY_CAST(regexp_extract(trim(goals_for), '^([0-9]+):([0-9]+)$', 1) AS INTEGER) END AS goals_for,
  CASE WHEN regexp_matches(trim(goals_for), '^([0-9]+):([0-9]+)$')
       THEN TRY_CAST(regexp_extract(trim(goals_for), '^([0-9]+):([0-9]+)$', 2) AS INTEGER) END AS goals_against,
  goal_difference, points
FROM standings"""

STANDINGS_RECONCILIATION_SQL = "WITH " + TABLES_CTE + ", " + SITE_CTE + """
SELECT COALESCE(s.league, d.league) AS league, COALESCE(s.season, d.season) AS season,
  COALESCE(s.team_name, d.team) AS team_name,
  s.matches_played AS site_played, s.points AS site_points, s.rank AS site_rank,
  d.played AS derived_played, d.points AS derived_points, d.rank AS derived_rank,
  CAST(s.points AS BIGINT) - d.points AS points_gap
FROM site s FULL OUTER JOIN lt d
  ON s.league = d.league AND s.season = d.season AND s.team_name = d.team"""

UNMATCHED_TEAM_NAMES_SQL = """
WITH mn AS (
  SELECT league, season, name, CAST(COUNT(*) AS BIGINT) AS rows FROM (
    SELECT rid, league, season, home_team AS name FROM match_stats
    UNION SELECT rid, league, season, away_team FROM match_stats)
  GROUP BY league, season, name),
vn AS (SELECT league, season, team AS name, CAST(COUNT(*) AS BIGINT) AS rows
       FROM team_market_values GROUP BY league, season, team),
both_ls AS (SELECT DISTINCT league, season FROM mn INTERSECT SELECT DISTINCT league, season FROM vn)
SELECT league, season, name, 'matches_only' AS side, rows FROM mn
WHERE (league, season) IN (SELECT (league, season) FROM both_ls)
  AND NOT EXISTS (SELECT 1 FROM vn WHERE vn.league = mn.league AND vn.season = mn.season AND vn.name = mn.name)
UNION ALL
SELECT league, season, name, 'values_only', rows FROM vn
WHERE (league, season) IN (SELECT (league, season) FROM both_ls)
  AND NOT EXISTS (SELECT 1 FROM mn WHERE mn.league = vn.league AND mn.season = vn.season AND mn.name = vn.name)"""

MERGE_SEASON_TABLES_SQL = "WITH " + DEDUP_CTE + ", " + SITE_CTE + """,
vals AS (
  SELECT league, season, team, MIN(market_value_total_mil_eur) AS tot,
    MIN(market_value_avg_mil_eur) AS av, MIN(avg_age) AS age
  FROM team_market_values GROUP BY league, season, team HAVING COUNT(*) = 1)
SELECT d.league, d.season,
  CAST(row_number() OVER (PARTITION BY d.league ORDER BY d.season DESC, d.id, d.match_id) AS BIGINT) AS rid,
  d.id, d.match_id, d.home_team, d.away_team, d.home_score, d.away_score, d.xg_home, d.xg_away,
  d.possession_home, d.possession_away, d.total_shots_home, d.total_shots_away,
  d.shots_on_target_home, d.shots_on_target_away, d.big_chances_home, d.big_chances_away,
  d.corners_home, d.corners_away, d.yellow_cards_home, d.yellow_cards_away,
  hv.tot AS home_market_value_total_mil_eur, hv.av AS home_market_value_avg_mil_eur,
  hv.age AS home_avg_age,
  av.tot AS away_market_value_total_mil_eur, av.av AS away_market_value_avg_mil_eur,
  av.age AS away_avg_age,
  hs.team_name AS team_name_home, hs.rank AS rank_home, hs.points AS points_home,
  hs.goal_difference AS goal_difference_home,
  aws.team_name AS team_name_away, aws.rank AS rank_away, aws.points AS points_away,
  aws.goal_difference AS goal_difference_away
FROM dedup d
LEFT JOIN site hs ON hs.league = d.league AND hs.season = d.season AND hs.team_name = d.home_team
LEFT JOIN site aws ON aws.league = d.league AND aws.season = d.season AND aws.team_name = d.away_team
LEFT JOIN vals hv ON hv.league = d.league AND hv.season = d.season AND hv.team = d.home_team
LEFT JOIN vals av ON av.league = d.league AND av.season = d.season AND av.team = d.away_team"""

XG_FINISHING_BY_TEAM_SQL = "WITH " + DEDUP_CTE + """,
sides AS (
  SELECT league, season, home_team AS team, home_score AS gf, away_score AS ga, xg_home AS xg,
    xg_away AS xga, NOT (xg_home = 0 AND xg_away = 0) AS has_xg FROM dedup
  UNION ALL
  SELECT league, season, away_team, away_score, home_score, xg_away, xg_home,
    NOT (xg_home = 0 AND xg_away = 0) FROM dedup),
agg AS (
  SELECT league, season, team, CAST(COUNT(*) AS BIGINT) AS matches,
    CAST(COUNT(CASE WHEN has_xg THEN 1 END) AS BIGINT) AS xg_matches,
    CAST(SUM(CASE WHEN has_xg THEN gf END) AS BIGINT) AS goals,
    SUM(CASE WHEN has_xg THEN xg END) AS xg,
    CAST(SUM(CASE WHEN has_xg THEN ga END) AS BIGINT) AS goals_against,
    SUM(CASE WHEN has_xg THEN xga END) AS xg_against
  FROM sides GROUP BY league, season, team)
SELECT league, season, team, matches, xg_matches, goals, xg, goals - xg AS goals_minus_xg,
  goals_against, xg_against, goals_against - xg_against AS conceded_minus_xga
FROM agg"""

HOME_ADVANTAGE_BY_LEAGUE_SQL = "WITH " + DEDUP_CTE + """
SELECT league, season, CAST(COUNT(*) AS BIGINT) AS matches,
  CAST(COUNT(CASE WHEN home_score > away_score THEN 1 END) AS BIGINT) AS home_wins,
  CAST(COUNT(CASE WHEN home_score = away_score THEN 1 END) AS BIGINT) AS draws,
  CAST(COUNT(CASE WHEN home_score < away_score THEN 1 END) AS BIGINT) AS away_wins,
  (3.0 * COUNT(CASE WHEN home_score > away_score THEN 1 END)
     + COUNT(CASE WHEN home_score = away_score THEN 1 END)) / COUNT(*) AS home_points_per_match,
  (3.0 * COUNT(CASE WHEN home_score < away_score THEN 1 END)
     + COUNT(CASE WHEN home_score = away_score THEN 1 END)) / COUNT(*) AS away_points_per_match,
  CAST(SUM(home_score) AS DOUBLE) / COUNT(*) AS home_goals_per_match,
  CAST(SUM(away_score) AS DOUBLE) / COUNT(*) AS away_goals_per_match
FROM dedup GROUP BY league, season"""
