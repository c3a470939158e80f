"""DuckDB reference SQL for the ingestion queries."""

from reviewlytics.queries.cleaning_sql import TYPED_CTE

COLLECTED_CTE = """
collected AS (
    SELECT store_id, content AS review, score AS rating, posted_at AS date, bank,
           'Google Play' AS source
    FROM store_reviews JOIN apps USING (app_id) WHERE lang = 'en' AND country = 'et')"""

COLLECTED_REVIEWS = f"WITH {COLLECTED_CTE} SELECT * EXCLUDE (store_id) FROM collected"

SOURCE_STATUS = """
SELECT *, CASE WHEN landed_count = 0 THEN 'failed' WHEN collected_count < 400 THEN 'short'
               ELSE 'ok' END AS status,
       row_number() OVER (ORDER BY collected_count DESC, bank)::INTEGER AS rank_no
FROM (SELECT bank, app_id, count(store_id) AS landed_count,
             count(*) FILTER (lang = 'en' AND country = 'et') AS collected_count,
             max(posted_at) FILTER (lang = 'en' AND country = 'et') AS newest_posted_at
      FROM apps LEFT JOIN store_reviews USING (app_id) GROUP BY bank, app_id)"""

NEWEST_ONE_STAR_REVIEWS = f"""
WITH {COLLECTED_CTE}
SELECT bank, row_number() OVER (
           PARTITION BY bank ORDER BY date DESC NULLS LAST, store_id, review NULLS LAST
       )::INTEGER AS rank_no, store_id, date, review
FROM (SELECT DISTINCT bank, store_id, date, review FROM collected WHERE rating = 1)
QUALIFY rank_no <= 400"""

CURRENT_REVIEWS = """
SELECT store_id, app_id, content, score, posted_at,
       min(fetched_at) OVER (PARTITION BY store_id) AS first_fetched_at,
       max(fetched_at) OVER (PARTITION BY store_id) AS last_fetched_at
FROM store_reviews
QUALIFY row_number() OVER (
    PARTITION BY store_id ORDER BY fetched_at DESC, posted_at DESC NULLS LAST,
        score DESC NULLS LAST, content DESC NULLS LAST, app_id DESC) = 1"""

EDIT_OUTCOMES = """
SELECT app_id, count(*) AS review_count, count(*) FILTER (change > 0) AS raised_count,
       count(*) FILTER (change < 0) AS lowered_count, avg(nullif(change, 0)) AS mean_change
FROM (SELECT app_id, score - first(score) OVER history AS change
      FROM store_reviews WHERE score BETWEEN 1 AND 5
      WINDOW history AS (
          PARTITION BY store_id ORDER BY fetched_at, posted_at NULLS FIRST, score, app_id)
      QUALIFY lead(store_id) OVER history IS NULL)
GROUP BY app_id"""

EXPORTED_REVIEWS = (
    f"WITH {TYPED_CTE} SELECT seq, review, rating, date, bank, source FROM typed"
)
