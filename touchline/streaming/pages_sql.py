"""Reference SQL (DuckDB dialect) for the final table of the streaming jobs."""

PAGE_FETCH_WINDOWS_SQL = """
SELECT league, kind, date_trunc('hour', fetched_at) AS window_start,
  date_trunc('hour', fetched_at) + INTERVAL 1 HOUR AS window_end,
  CAST(COUNT(*) AS BIGINT) AS pages, CAST(SUM(COALESCE(length(html), 0)) AS BIGINT) AS html_chars
FROM (SELECT DISTINCT page_id, league, kind, fetched_at, html FROM web_pages)
GROUP BY league, kind, date_trunc('hour', fetched_at)"""
