"""DuckDB reference SQL for the warehouse load and maintenance queries."""

from reviewlytics.queries.sentiment_sql import build_scoring_ctes
from reviewlytics.queries.shared_sql import (
    parse_timestamp,
    mean_to_two_decimals,
    normalize_text,
    null_if_missing,
)

VALIDATED_CTE = f"""
judged AS (
    SELECT a.*, bank_name, {parse_timestamp("date")}::DATE AS review_date,
           TRY_CAST(compound_score::VARCHAR AS DECIMAL(18,4)) AS sentiment_score,
           CASE WHEN {null_if_missing("review")} IS NULL THEN 'no_review'
                WHEN rating IS NULL THEN 'no_rating' WHEN bank_name IS NULL THEN 'unknown_bank'
                WHEN length(sentiment_label) > 50 THEN 'label_too_long'
                WHEN length(topic_label) > 255 THEN 'topic_too_long'
                WHEN NOT isnan(compound_score) AND coalesce(abs(sentiment_score), 10) >= 10
                    THEN 'score_overflow' END AS reason
    FROM analyzed_reviews a LEFT JOIN apps ON apps.bank = {null_if_missing("a.bank")})"""

_LOADED_CTES = f"""{VALIDATED_CTE},
failed AS (
    SELECT batch_id FROM judged
    WHERE reason IN ('label_too_long', 'topic_too_long', 'score_overflow')),
loaded AS (
    SELECT batch_id, bank_name, review AS review_text, rating, review_date,
           {null_if_missing("j.sentiment_label")} AS sentiment_label,
           TRY_CAST(j.sentiment_score AS DECIMAL(5,4)) AS sentiment_score, topic_cluster,
           {null_if_missing("j.topic_label")} AS topic_label, 'Google Play Store' AS source
    FROM judged j ANTI JOIN failed USING (batch_id) WHERE reason IS NULL)"""

# Newly generated IDs are arbitrary, so these two queries omit the ID columns.
LOADED_REVIEWS_WITHOUT_IDS = f"WITH {_LOADED_CTES} SELECT * FROM loaded"

REGISTERED_BANKS_WITHOUT_IDS = """
SELECT bank_name, app_name, false AS is_new FROM banks
UNION ALL
SELECT bank_name, min(bank), true FROM apps ANTI JOIN banks USING (bank_name)
WHERE bank_name IS NOT NULL GROUP BY bank_name"""

REJECTED_REVIEWS = f"""
WITH {_LOADED_CTES}
SELECT batch_id, bank, date, rating, review, coalesce(j.reason, 'batch_rolled_back') AS reason
FROM judged j WHERE j.reason IS NOT NULL OR batch_id IN (SELECT batch_id FROM failed)"""

RELOAD_COUNTS = f"""
WITH {_LOADED_CTES}
SELECT bank_name, count(*) AS offered_count, count(*) FILTER (known) AS already_stored_count,
       count(*) FILTER (NOT known) AS added_count, 0::BIGINT AS added_on_rerun
FROM (SELECT bank_name, EXISTS (
          SELECT 1 FROM stored_reviews s JOIN banks b USING (bank_id)
          WHERE b.bank_name = l.bank_name AND s.review_text = l.review_text
            AND s.rating = l.rating AND s.review_date IS NOT DISTINCT FROM l.review_date) AS known
      FROM loaded l)
GROUP BY bank_name"""

DATABASE_METRICS = f"""
WITH {_LOADED_CTES}
SELECT bank_name, count(rating) AS review_count,
       count(*) FILTER (sentiment_label = 'NEGATIVE') AS negative_count,
       count(rating) - count(review_date) AS undated_count,
       coalesce(sum(length(review_text)), 0)::BIGINT AS text_length,
       {mean_to_two_decimals("rating")} AS average_rating
FROM (SELECT DISTINCT bank_name FROM apps WHERE bank_name IS NOT NULL)
     LEFT JOIN loaded USING (bank_name)
GROUP BY bank_name"""

RESCORED_REVIEWS = f"""
WITH texts AS (SELECT review_id AS seq, {normalize_text("review_text")} AS review FROM stored_reviews),
{build_scoring_ctes("texts")}
SELECT * FROM (
    SELECT review_id, s.sentiment_label AS old_label, scored.sentiment_label AS new_label,
           sentiment_score AS old_score, compound_score::DECIMAL(5,4) AS new_score
    FROM stored_reviews s JOIN scored ON seq = review_id)
WHERE old_label IS DISTINCT FROM new_label OR old_score IS DISTINCT FROM new_score"""

RETIRED_BANKS = """
WITH marked AS (
    SELECT bank_id, bank_name,
           NOT EXISTS (SELECT 1 FROM apps a WHERE a.bank_name = b.bank_name) AS deleted
    FROM banks b)
SELECT bank_id, bank_name, deleted, count(review_id) FILTER (deleted) AS reviews_deleted,
       count(review_id) FILTER (NOT deleted) AS reviews_kept
FROM marked LEFT JOIN stored_reviews USING (bank_id) GROUP BY bank_id, bank_name, deleted
UNION ALL
SELECT NULL, NULL, false, 0, count(*) FROM stored_reviews ANTI JOIN banks USING (bank_id)"""

DUPLICATE_REVIEWS = """
SELECT review_id, min(review_id) OVER (
           PARTITION BY bank_id, review_text, rating, review_date, sentiment_label,
                        sentiment_score, topic_cluster, topic_label, source) AS kept_review_id,
       bank_id
FROM stored_reviews QUALIFY kept_review_id < review_id"""

CONSTRAINT_VIOLATIONS = """
WITH b AS (
    SELECT *, count(bank_id) OVER (PARTITION BY bank_id) AS id_uses,
           count(bank_name) OVER (PARTITION BY bank_name) AS name_uses FROM banks),
r AS (SELECT *, count(review_id) OVER (PARTITION BY review_id) AS id_uses FROM stored_reviews),
checks(check_name, rows_checked, violations) AS (
    SELECT 'bank_id_key', count(*), count(*) FILTER (id_uses <> 1) FROM b
    UNION ALL SELECT 'bank_name_key', count(*), count(*) FILTER (name_uses <> 1) FROM b
    UNION ALL SELECT 'bank_name_width', count(*), count(*) FILTER (length(bank_name) > 255) FROM b
    UNION ALL SELECT 'app_name_width', count(*), count(*) FILTER (length(app_name) > 255) FROM b
    UNION ALL SELECT 'review_id_key', count(*), count(*) FILTER (id_uses <> 1) FROM r
    UNION ALL SELECT 'review_text_not_null', count(*), count(*) - count(review_text) FROM r
    UNION ALL SELECT 'rating_not_null', count(*), count(*) - count(rating) FROM r
    UNION ALL SELECT 'bank_exists', count(*), count(bank_id) FILTER (
        NOT EXISTS (SELECT 1 FROM banks WHERE banks.bank_id = r.bank_id)) FROM r
    UNION ALL SELECT 'sentiment_label_width', count(*),
        count(*) FILTER (length(sentiment_label) > 50) FROM r
    UNION ALL SELECT 'topic_label_width', count(*),
        count(*) FILTER (length(topic_label) > 255) FROM r
    UNION ALL SELECT 'source_width', count(*), count(*) FILTER (length(source) > 100) FROM r
    UNION ALL SELECT 'populated', count(*), (count(*) = 0)::BIGINT FROM r)
SELECT *, violations = 0 AS passed FROM checks"""

REPORT_TOTALS = f"""
WITH {_LOADED_CTES}
SELECT bank_name, sentiment_label, topic_label, count(*) AS review_count,
       sum(rating)::BIGINT AS rating_sum, count(*) FILTER (added) AS added_count
FROM (SELECT bank_name, sentiment_label, topic_label, rating, false AS added
      FROM stored_reviews LEFT JOIN banks USING (bank_id)
      UNION ALL SELECT bank_name, sentiment_label, topic_label, rating, true FROM loaded)
GROUP BY bank_name, sentiment_label, topic_label"""
