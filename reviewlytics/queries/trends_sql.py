"""DuckDB reference SQL for the trend queries."""

from reviewlytics.queries.cleaning_sql import build_documents_cte
from reviewlytics.queries.ingest_sql import CURRENT_REVIEWS
from reviewlytics.queries.sentiment_sql import SCORED_CTES
from reviewlytics.queries.shared_sql import normalize_text
from reviewlytics.queries.terms_sql import TERM_COUNT_CTES

_DATED_CTE = """
dated AS (
    SELECT *, date_trunc('month', review_date)::DATE AS review_month,
           date_trunc('quarter', review_date)::DATE AS quarter_start
    FROM stored_reviews JOIN banks USING (bank_id) WHERE review_date IS NOT NULL)"""

_STORED_TERM_CTES = f"""
texts AS (SELECT review_id AS seq, {normalize_text("review_text")} AS review FROM stored_reviews),
{build_documents_cte("texts")}, {TERM_COUNT_CTES}"""

MONTHLY_TREND = f"""
WITH {_DATED_CTE},
months AS (
    SELECT bank_name, review_month, count(*) AS review_count, avg(rating) AS mean_rating,
           avg(sentiment_score)::DOUBLE AS mean_score,
           100.0::DOUBLE * count(*) FILTER (sentiment_label = 'NEGATIVE') AS points
    FROM dated GROUP BY bank_name, review_month)
SELECT m.* EXCLUDE (points), points / review_count AS negative_pct,
       m.points / m.review_count - (
           SELECT p.points / p.review_count FROM months p WHERE p.bank_name = m.bank_name
              AND date_diff('month', p.review_month, m.review_month) = 1) AS change_points,
       (SELECT sum(p.points) / sum(p.review_count) FROM months p WHERE p.bank_name = m.bank_name
           AND date_diff('month', p.review_month, m.review_month) BETWEEN 0 AND 2)
           AS negative_pct_3m
FROM months m"""

NEGATIVE_SPIKES = f"""
WITH {_DATED_CTE},
topics AS (
    SELECT bank_name, review_date, topic_label, count(*) AS n FROM dated
    WHERE sentiment_label = 'NEGATIVE' GROUP BY bank_name, review_date, topic_label),
days AS (
    SELECT bank_name, review_date, sum(n)::BIGINT AS negative_count,
           first(topic_label ORDER BY topic_label IS NULL, n DESC, topic_label) AS top_topic
    FROM topics GROUP BY bank_name, review_date)
SELECT bank_name, review_date, negative_count, recent / 28 AS baseline,
       negative_count >= 5 AND 28 * negative_count > 3 * recent AS is_spike, top_topic
FROM (SELECT *, (SELECT coalesce(sum(p.negative_count), 0) FROM days p
                 WHERE p.bank_name = d.bank_name
                   AND d.review_date - p.review_date BETWEEN 1 AND 28) AS recent
      FROM days d)"""

LEADING_COMPLAINTS = f"""
WITH {_DATED_CTE},
leaders AS (
    SELECT bank_name, quarter_start, topic_label, count(*) AS review_count,
           100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY bank_name, quarter_start)
               AS share_pct
    FROM dated WHERE sentiment_label = 'NEGATIVE' AND topic_label IS NOT NULL
    GROUP BY bank_name, quarter_start, topic_label
    QUALIFY row_number() OVER (
        PARTITION BY bank_name, quarter_start ORDER BY count(*) DESC, topic_label) = 1),
streaks AS (
    SELECT *, 4 * year(quarter_start) + quarter(quarter_start) - row_number() OVER (
               PARTITION BY bank_name, topic_label ORDER BY quarter_start) AS streak
    FROM leaders)
SELECT * EXCLUDE (streak), row_number() OVER (
           PARTITION BY bank_name, topic_label, streak ORDER BY quarter_start
       )::INTEGER AS quarters_on_top
FROM streaks"""

EMERGING_WORDS = f"""
WITH {_STORED_TERM_CTES},
uses AS (
    SELECT date_trunc('month', review_date)::DATE AS review_month, term AS word, count(*) AS n
    FROM counts JOIN stored_reviews ON review_id = seq
    WHERE ngram = 1 AND sentiment_label = 'NEGATIVE' AND review_date IS NOT NULL GROUP BY ALL),
grown AS (
    SELECT u.review_month, u.word, u.n AS review_count, coalesce(p.n, 0) AS previous_count,
           (review_count + 1) / (previous_count + 1) AS growth
    FROM uses u LEFT JOIN uses p
        ON p.word = u.word AND p.review_month + INTERVAL 1 MONTH = u.review_month)
SELECT review_month, row_number() OVER (
           PARTITION BY review_month ORDER BY growth DESC, review_count DESC, word
       )::INTEGER AS rank_no, word, review_count, previous_count, growth
FROM grown WHERE review_count > previous_count QUALIFY rank_no <= 10"""

COMPLAINT_PHRASES = f"""
WITH {_STORED_TERM_CTES},
uses AS (
    SELECT bank_name, term AS phrase,
           count(*) FILTER (sentiment_label = 'NEGATIVE') AS negative_count,
           count(*) AS review_count
    FROM counts JOIN stored_reviews ON review_id = seq JOIN banks USING (bank_id)
    WHERE ngram = 2 GROUP BY bank_name, term)
SELECT bank_name, row_number() OVER (
           PARTITION BY bank_name ORDER BY negative_count DESC, phrase)::INTEGER AS rank_no,
       phrase, negative_count, review_count
FROM uses WHERE negative_count > 0 QUALIFY rank_no <= 10"""

RELEASE_IMPACT = f"""
WITH {SCORED_CTES}
SELECT release_id, a.bank, version_name, count(*) FILTER (date < released_at) AS before_count,
       count(*) FILTER (date >= released_at) AS after_count,
       avg(sentiment_numeric) FILTER (date < released_at) AS before_net,
       avg(sentiment_numeric) FILTER (date >= released_at) AS after_net,
       after_net - before_net AS net_change
FROM app_releases JOIN apps a USING (app_id)
     LEFT JOIN scored s ON s.bank = a.bank AND date >= released_at - INTERVAL 14 DAY
                                           AND date < released_at + INTERVAL 14 DAY
WHERE released_at IS NOT NULL GROUP BY release_id, a.bank, version_name"""

RELEASE_RATINGS = f"""
WITH attributed AS (
    SELECT c.app_id, release_id, version_name, score
    FROM ({CURRENT_REVIEWS}) c
         LEFT JOIN app_releases r ON r.app_id = c.app_id AND released_at <= posted_at
    QUALIFY row_number() OVER (
        PARTITION BY store_id ORDER BY released_at DESC, release_id DESC) = 1)
SELECT app_id, release_id, version_name, count(*) AS review_count,
       count(*) FILTER (score BETWEEN 1 AND 5) AS rated_count,
       count(*) FILTER (score IN (1, 2)) AS low_count,
       avg(score) FILTER (score BETWEEN 1 AND 5) AS mean_score
FROM attributed GROUP BY app_id, release_id, version_name"""
