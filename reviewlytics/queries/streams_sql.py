"""DuckDB reference SQL for the streaming queries' results once all input is processed."""

from reviewlytics.queries.cleaning_sql import CLEANED_CTES, build_documents_cte
from reviewlytics.queries.ingest_sql import COLLECTED_CTE, CURRENT_REVIEWS
from reviewlytics.queries.sentiment_sql import SCORED_CTES
from reviewlytics.queries.shared_sql import mean_to_two_decimals, normalize_text
from reviewlytics.queries.terms_sql import TERM_COUNT_CTES, VOCABULARY, TFIDF_CTE
from reviewlytics.queries.topics_sql import ASSIGNMENT_CTES
from reviewlytics.queries.warehouse_sql import VALIDATED_CTE

REVIEW_VERSIONS = f"WITH {COLLECTED_CTE} SELECT DISTINCT * FROM collected"

CLEAN_REVIEWS = f"WITH {CLEANED_CTES} SELECT * FROM clean"

DAILY_SENTIMENT = f"""
WITH {SCORED_CTES}
SELECT bank, date::DATE AS review_date, sentiment_label, count(*) AS review_count,
       sum(rating)::BIGINT AS rating_sum
FROM scored GROUP BY ALL"""

THEME_COUNTS = f"""
WITH vocabulary AS MATERIALIZED ({VOCABULARY}),
arrivals AS MATERIALIZED (
    SELECT row_number() OVER () AS seq, app_id, {normalize_text("content")} AS review
    FROM (SELECT DISTINCT app_id, store_id, content FROM store_reviews)),
{build_documents_cte("arrivals")}, {TERM_COUNT_CTES}, {TFIDF_CTE}, {ASSIGNMENT_CTES}
SELECT app_id, topic_cluster, count(*) AS review_count,
       count(*) FILTER (own_length = 0) AS unknown_count
FROM arrivals JOIN assigned USING (seq) JOIN lengths USING (seq) GROUP BY app_id, topic_cluster"""

BATCH_OUTCOMES = f"""
WITH {VALIDATED_CTE}
SELECT batch_id, count(*) FILTER (reason IS NULL) AS loaded_count,
       coalesce(sum(rating) FILTER (reason IS NULL), 0)::BIGINT AS rating_sum,
       count(*) FILTER (reason IS NULL AND review_date IS NULL) AS undated_count,
       count(reason) AS quarantined_count
FROM judged GROUP BY batch_id"""

CURRENT_RATINGS = f"""
SELECT app_id, count(*) AS review_count, count(stars) AS rated_count,
       count(*) FILTER (stars <= 2) AS low_count, {mean_to_two_decimals("stars")} AS average_rating
FROM (SELECT app_id, CASE WHEN score BETWEEN 1 AND 5 THEN score END AS stars
      FROM ({CURRENT_REVIEWS}))
GROUP BY app_id"""

LOW_RATING_PERIODS = """
SELECT app_id, period_start, period_start + INTERVAL 24 HOUR AS period_end,
       count(*) AS review_count, count(*) FILTER (score <= 2) AS low_count,
       low_count >= 5 AND 2 * low_count > review_count AS alert
FROM (SELECT app_id, score,
             time_bucket(INTERVAL 6 HOUR, posted_at) - to_hours(unnest([0, 6, 12, 18]))
                 AS period_start
      FROM (SELECT DISTINCT app_id, store_id, posted_at, score FROM store_reviews
            WHERE posted_at IS NOT NULL AND score BETWEEN 1 AND 5))
GROUP BY app_id, period_start HAVING low_count > 0"""
