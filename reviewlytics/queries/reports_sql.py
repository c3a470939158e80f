"""DuckDB reference SQL for the report queries."""

from reviewlytics.queries.shared_sql import mean_to_two_decimals

_MEAN_RATING = mean_to_two_decimals("rating")

OVERALL_RATING = f"""
SELECT count(*) AS total_reviews, {_MEAN_RATING} AS average_rating, count(*) > 0 AS populated
FROM stored_reviews"""

BANK_METRICS = f"""
SELECT bank_name, row_number() OVER (ORDER BY count(*) DESC, bank_name)::INTEGER AS rank_no,
       count(*) AS review_count, {_MEAN_RATING} AS average_rating
FROM stored_reviews JOIN banks USING (bank_id) GROUP BY bank_name"""

SENTIMENT_COUNTS = """
SELECT bank_name, sentiment_label, count(*) AS review_count, row_number() OVER (
           PARTITION BY bank_name ORDER BY count(*) DESC, sentiment_label NULLS LAST
       )::INTEGER AS rank_no
FROM stored_reviews JOIN banks USING (bank_id) GROUP BY bank_name, sentiment_label"""

SENTIMENT_TABLE = """
SELECT bank_name, row_number() OVER (ORDER BY count(*) DESC, bank_name)::INTEGER AS rank_no,
       count(*) FILTER (sentiment_label = 'POSITIVE') AS positive_count,
       count(*) FILTER (sentiment_label = 'NEGATIVE') AS negative_count,
       count(*) FILTER (sentiment_label = 'NEUTRAL') AS neutral_count, count(*) AS total_count,
       positive_count / total_count * 100 AS positive_pct,
       negative_count / total_count * 100 AS negative_pct,
       neutral_count / total_count * 100 AS neutral_pct
FROM stored_reviews JOIN banks USING (bank_id) GROUP BY bank_name"""

TOP_NEGATIVE_TOPICS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, topic_label NULLS LAST)::INTEGER AS rank_no,
       topic_label, count(*) AS review_count
FROM stored_reviews WHERE sentiment_label = 'NEGATIVE' GROUP BY topic_label QUALIFY rank_no <= 5"""

VOLUME_CHART = f"""
SELECT bank_name, rank_no - 1 AS x, review_count AS height,
       format('{{:,}}', review_count) AS label_text,
       review_count + max(review_count) OVER () / 100 AS label_y
FROM ({BANK_METRICS})"""

SENTIMENT_CHART = f"""
SELECT bank_name, segment, (dense_rank() OVER (ORDER BY bank_name) - 1)::INTEGER AS x, bottom,
       height, bottom + height / 2 AS label_y,
       CASE WHEN 20 * reviews > total_count THEN printf('%.1f%%', height) END AS label_text
FROM (SELECT bank_name, total_count, unnest(['POSITIVE', 'NEUTRAL', 'NEGATIVE']) AS segment,
             unnest([positive_count, neutral_count, negative_count]) AS reviews,
             unnest([positive_pct, neutral_pct, negative_pct]) AS height,
             unnest([0, positive_pct, positive_pct + neutral_pct]) AS bottom
      FROM ({SENTIMENT_TABLE}))"""

REPORT_LINES = rf"""
SELECT 1 AS section, unnest([1, 2]) AS line_no, unnest([
    format('| Total Reviews Analyzed | {{:,}} |', total_reviews),
    '| Weighted Average Rating | ' || average_rating || ' / 5.00 |']) AS line
FROM ({OVERALL_RATING}) WHERE populated
UNION ALL
SELECT 2, rank_no, format('| {{}} | {{:,}} | {{}} |', replace(bank_name, '|', '\|'), review_count,
                          average_rating::VARCHAR)
FROM ({BANK_METRICS})
UNION ALL
SELECT 3, 4 * rank_no + unnest([-3, -2, -1, 0]), unnest([
    format('### {{}} (Total: {{:,}} Reviews)', bank_name, total_count),
    format('| ✅ Positive | {{:,}} | {{:.1f}}% |', positive_count, positive_pct),
    format('| 🔴 Negative | {{:,}} | {{:.1f}}% |', negative_count, negative_pct),
    format('| 🟡 Neutral | {{:,}} | {{:.1f}}% |', neutral_count, neutral_pct)])
FROM ({SENTIMENT_TABLE})
UNION ALL
SELECT 4, rank_no, format('| {{}} | {{}} | {{:,}} |', rank_no,
                          replace(coalesce(topic_label, 'None'), '|', '\|'), review_count)
FROM ({TOP_NEGATIVE_TOPICS})"""

_MAIN_TOPICS = """
SELECT bank_name, row_number() OVER (
           PARTITION BY bank_name ORDER BY count(*) DESC, topic_label NULLS LAST
       )::INTEGER AS rank_no, topic_label, count(*) AS review_count,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY bank_name) AS share_pct,
       share_pct / (100.0::DOUBLE * sum(count(*)) OVER (PARTITION BY topic_label)
                    / sum(count(*)) OVER ()) AS lift
FROM stored_reviews JOIN banks USING (bank_id) WHERE sentiment_label = '{label}'
GROUP BY bank_name, topic_label QUALIFY rank_no <= 5"""

PAIN_POINTS = _MAIN_TOPICS.format(label="NEGATIVE")

PRAISED_TOPICS = _MAIN_TOPICS.format(label="POSITIVE")

STAR_DISTRIBUTION = """
SELECT bank_name, stars AS rating, count(*) FILTER (given = stars) AS review_count,
       100.0::DOUBLE * review_count / count(*) AS share_pct
FROM (SELECT bank_name, rating AS given, unnest([1, 2, 3, 4, 5]) AS stars
      FROM stored_reviews JOIN banks USING (bank_id) WHERE rating BETWEEN 1 AND 5)
GROUP BY bank_name, stars"""

DASHBOARD_CUBE = f"""
SELECT grouping(bank_name, review_month, sentiment_label, topic_label)::INTEGER AS rolled_up,
       bank_name, review_month, sentiment_label, topic_label, count(*) AS review_count,
       {_MEAN_RATING} AS average_rating
FROM (SELECT *, date_trunc('month', review_date)::DATE AS review_month
      FROM stored_reviews LEFT JOIN banks USING (bank_id))
GROUP BY CUBE (bank_name, review_month, sentiment_label, topic_label) HAVING count(*) > 0"""

# Sorted scores provide the exact ranks used to validate the approximate percentiles.
SORTED_SCORES = """
SELECT bank_name, list(sentiment_score ORDER BY sentiment_score) AS scores
FROM stored_reviews JOIN banks USING (bank_id) WHERE sentiment_score IS NOT NULL
GROUP BY bank_name"""
