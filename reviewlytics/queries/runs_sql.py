"""DuckDB reference SQL for the end-to-end pipeline runs."""

from reviewlytics.queries.cleaning_sql import build_documents_cte
from reviewlytics.queries.ingest_sql import COLLECTED_CTE
from reviewlytics.queries.sentiment_sql import SCORED_CTES
from reviewlytics.queries.shared_sql import mean_to_two_decimals

_STAGE_CTES = f"""{SCORED_CTES}, {build_documents_cte("clean")},
themed AS (SELECT * FROM scored SEMI JOIN documents USING (seq)),
loaded AS (
    SELECT * FROM themed JOIN apps USING (bank)
    WHERE bank_name IS NOT NULL AND review NOT IN ('nan', 'null'))"""

BANK_FINDINGS = f"""
WITH {_STAGE_CTES}
SELECT bank_name, row_number() OVER (ORDER BY count(*) DESC, bank_name)::INTEGER AS rank_no,
       count(*) AS review_count, {mean_to_two_decimals("rating")} AS average_rating,
       count(*) FILTER (sentiment_label = 'POSITIVE') AS positive_count,
       count(*) FILTER (sentiment_label = 'NEUTRAL') AS neutral_count,
       count(*) FILTER (sentiment_label = 'NEGATIVE') AS negative_count,
       100.0::DOUBLE * negative_count / review_count AS negative_pct
FROM loaded GROUP BY bank_name"""

STORE_FINDINGS = f"""
WITH {COLLECTED_CTE},
raw_reviews AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY bank, c.date DESC NULLS LAST) AS seq, review,
           rating::VARCHAR AS rating, strftime(c.date, '%Y-%m-%d %H:%M:%S') AS date, bank, source
    FROM collected c)
SELECT * FROM ({BANK_FINDINGS})"""

_STAGE_AGGREGATES = "count(*) AS row_count, coalesce(sum(rating), 0)::BIGINT AS rating_sum, 1 AS completions"

SAVED_STAGES = f"""
WITH {_STAGE_CTES}
SELECT 'clean' AS stage, {_STAGE_AGGREGATES} FROM clean
UNION ALL SELECT 'sentiment', {_STAGE_AGGREGATES} FROM scored
UNION ALL SELECT 'topics', {_STAGE_AGGREGATES} FROM themed
UNION ALL SELECT 'load', {_STAGE_AGGREGATES} FROM loaded"""
