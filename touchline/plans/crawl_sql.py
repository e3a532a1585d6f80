"""Reference SQL (DuckDB dialect) for the crawl monitoring jobs."""

LATEST_PAGE_PER_URL_SQL = """
WITH usable AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM web_pages WHERE html IS NOT NULL AND length(html) > 0),
f AS (SELECT url, CAST(COUNT(DISTINCT page_id) AS BIGINT) AS fetches FROM web_pages GROUP BY url)
SELECT u.url, u.page_id, u.league, u.season, u.kind, u.fetched_at, u.html, f.fetches
FROM usable u JOIN f ON f.url = u.url WHERE u.rn = 1"""

PAGE_KIND_COVERAGE_SQL = """
SELECT league, season, kind, CAST(COUNT(DISTINCT page_id) AS BIGINT) AS pages,
  CAST(COUNT(*) AS BIGINT) AS deliveries, CAST(COUNT(DISTINCT url) AS BIGINT) AS urls,
  CAST(COUNT(DISTINCT CASE WHEN html IS NULL OR length(html) = 0 THEN page_id END) AS BIGINT) AS empty_pages,
  MIN(fetched_at) AS first_fetch, MAX(fetched_at) AS last_fetch
FROM web_pages GROUP BY league, season, kind"""

PAGE_LATENESS_SQL = """
WITH p AS (SELECT DISTINCT page_id, league, kind, fetched_at FROM web_pages),
s AS (SELECT *, MAX(fetched_at) OVER (ORDER BY page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS prior_max FROM p)
SELECT page_id, league, kind, fetched_at, prior_max,
  CAST(epoch_us(prior_max) - epoch_us(fetched_at) AS BIGINT) AS lateness_us
FROM s WHERE fetched_at < prior_max"""
