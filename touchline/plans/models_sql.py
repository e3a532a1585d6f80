"""Reference SQL (DuckDB dialect) for the deterministic baseline jobs."""

from touchline.plans.history_sql import TIERS_CTE


def report_sql(pairs_cte: str) -> str:
    """Classification report over a CTE ``p(label, prediction)``."""
    return "WITH " + pairs_cte + """,
classes AS (SELECT label AS c FROM p UNION SELECT prediction FROM p),
counts AS (
  SELECT c.c,
    (SELECT COUNT(*) FROM p WHERE p.label = c.c) AS support,
    (SELECT COUNT(*) FROM p WHERE p.prediction = c.c) AS predicted,
    (SELECT COUNT(*) FROM p WHERE p.label = c.c AND p.prediction = c.c) AS tp
  FROM classes c),
pr AS (
  SELECT CAST(c AS VARCHAR) AS row_label, support,
    CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM counts),
cls AS (
  SELECT row_label, precision, recall,
    CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
    support
  FROM pr),
tot AS (SELECT COUNT(*) AS n, SUM(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS hits FROM p)
SELECT row_label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM cls
UNION ALL
SELECT 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
  CASE WHEN n = 0 THEN 0.0 ELSE hits / n END, CAST(n AS BIGINT) FROM tot
UNION ALL
SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), CAST((SELECT n FROM tot) AS BIGINT) FROM cls
UNION ALL
SELECT 'weighted avg', SUM(precision * support) / (SELECT n FROM tot),
  SUM(recall * support) / (SELECT n FROM tot), SUM(f1 * support) / (SELECT n FROM tot),
  CAST((SELECT n FROM tot) AS BIGINT) FROM cls"""


PERSISTENCE_BASELINE_REPORT_SQL = report_sql(TIERS_CTE[1:] + """,
p AS (
  SELECT t.tier AS label, COALESCE(prev.tier, 1) AS prediction
  FROM tiers t LEFT JOIN tiers prev
    ON prev.league = t.league AND prev.team = t.team
   AND printf('%d/%02d', CAST(substr(prev.season, 1, 4) AS INTEGER) + 1,
              (CAST(substr(prev.season, 1, 4) AS INTEGER) + 2) % 100) = t.season
  WHERE t.season = '2024/25')""")

PREVIOUS_RANK_BASELINE_METRICS_SQL = "WITH " + TIERS_CTE[1:] + """,
pairs AS (
  SELECT t.season, CAST(t.rank AS DOUBLE) AS y, CAST(r.prev_rank AS DOUBLE) AS x
  FROM tiers t JOIN ratings r ON r.league = t.league AND r.season = t.season AND r.team = t.team
  WHERE t.season IN ('2022/23', '2023/24', '2024/25')),
g AS (
  SELECT season, COUNT(*) AS n, AVG(abs(y - x)) AS mae, SUM((y - x) * (y - x)) AS sse,
    SUM(y * y) - SUM(y) * SUM(y) / COUNT(*) AS sst
  FROM pairs GROUP BY season
  UNION ALL
  SELECT NULL, COUNT(*), AVG(abs(y - x)), SUM((y - x) * (y - x)), SUM(y * y) - SUM(y) * SUM(y) / COUNT(*)
  FROM pairs)
SELECT season, CAST(n AS BIGINT) AS n, mae,
  CASE WHEN sse = 0 AND sst = 0 THEN 1.0 WHEN sst = 0 THEN 0.0 ELSE 1 - sse / sst END AS r2
FROM g"""
