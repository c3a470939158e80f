"""DuckDB reference SQL for the deterministic topic queries."""

from reviewlytics.queries.cleaning_sql import CLEANED_CTES
from reviewlytics.queries.sentiment_sql import SCORED_CTES
from reviewlytics.queries.terms_sql import VECTORIZATION_CTES

# Depends on the ``documents``, ``vocabulary`` and ``weights`` CTEs.
ASSIGNMENT_CTES = """
centroids AS (
    SELECT topic_cluster, term, if(isfinite(weight) AND idf IS NOT NULL, weight, 0) AS weight
    FROM starting_centroids LEFT JOIN vocabulary USING (term)),
lengths AS (
    SELECT seq, coalesce(sum(weight * weight), 0) AS own_length
    FROM documents LEFT JOIN weights USING (seq) GROUP BY seq),
distances AS (
    SELECT seq, topic_cluster, own_length - 2 * coalesce(dot, 0) + centroid_length AS distance
    FROM (SELECT *, unnest((SELECT list(DISTINCT topic_cluster) FROM centroids)) AS topic_cluster
          FROM lengths)
    JOIN (SELECT topic_cluster, sum(weight * weight) AS centroid_length
          FROM centroids GROUP BY topic_cluster) USING (topic_cluster)
    LEFT JOIN (SELECT seq, topic_cluster, sum(w.weight * c.weight) AS dot
               FROM weights w JOIN centroids c USING (term) GROUP BY seq, topic_cluster)
        USING (seq, topic_cluster)),
assigned AS MATERIALIZED (
    SELECT seq, min(topic_cluster) AS topic_cluster, arg_min(distance, topic_cluster) AS distance
    FROM (SELECT * FROM distances QUALIFY distance <= min(distance) OVER (PARTITION BY seq) + 1e-9)
    GROUP BY seq)"""

_CLUSTER_MEAN_CTES = f"""{CLEANED_CTES}, {VECTORIZATION_CTES}, {ASSIGNMENT_CTES},
sizes AS (SELECT topic_cluster, count(*) AS member_count FROM assigned GROUP BY topic_cluster),
means AS MATERIALIZED (
    SELECT topic_cluster, term, sum(w.weight) / member_count AS weight, count(*) AS review_count,
           member_count
    FROM weights w JOIN assigned USING (seq) JOIN sizes USING (topic_cluster)
    GROUP BY topic_cluster, term, member_count),
mean_lengths AS (
    SELECT topic_cluster, sum(weight * weight) AS mean_length FROM means GROUP BY topic_cluster),
mean_dots AS (
    SELECT seq, topic_cluster, sum(w.weight * m.weight) AS dot
    FROM weights w JOIN means m USING (term) GROUP BY seq, topic_cluster)"""

NEAREST_THEMES = f"WITH {CLEANED_CTES}, {VECTORIZATION_CTES}, {ASSIGNMENT_CTES} SELECT * FROM assigned"

THEME_MEANS = f"WITH {_CLUSTER_MEAN_CTES} SELECT * FROM means"

THEME_KEYWORDS = f"""
WITH {_CLUSTER_MEAN_CTES}
SELECT topic_cluster, 'Topic ' || (topic_cluster + 1) AS topic_name,
       list(term ORDER BY round(weight, 9) DESC, term)[:10] AS keywords,
       topic_name || ': ' || array_to_string(keywords, ' | ') AS topic_label,
       NULL::VARCHAR AS inferred_theme
FROM means GROUP BY topic_cluster"""

THEME_EXEMPLARS = f"""
WITH {_CLUSTER_MEAN_CTES}
SELECT topic_cluster, row_number() OVER (
           PARTITION BY topic_cluster ORDER BY round(dot / sqrt(mean_length), 9) DESC, seq
       )::INTEGER AS rank_no, seq, review, rating, dot / sqrt(mean_length) AS similarity
FROM assigned JOIN mean_dots USING (seq, topic_cluster) JOIN mean_lengths USING (topic_cluster)
     JOIN clean USING (seq)
WHERE seq IN (SELECT min(seq) FROM documents GROUP BY review_processed)
QUALIFY rank_no <= 5"""

THEME_SCORECARD = f"""
WITH {SCORED_CTES}, {VECTORIZATION_CTES}, {ASSIGNMENT_CTES}
SELECT bank, topic_cluster, count(*) AS review_count,
       count(*) FILTER (sentiment_label = 'NEGATIVE') AS negative_count,
       avg(rating) AS mean_rating, avg(sentiment_numeric) AS net_sentiment,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY bank) AS share_pct
FROM assigned JOIN scored USING (seq) GROUP BY bank, topic_cluster"""

THEME_SILHOUETTES = f"""
WITH {_CLUSTER_MEAN_CTES},
clusters AS (
    SELECT topic_cluster, count(*) AS members, avg(own_length) AS member_length
    FROM assigned JOIN lengths USING (seq) GROUP BY topic_cluster),
gaps AS (
    SELECT seq, own, topic_cluster, members,
           own_length - 2 * coalesce(dot, 0) + member_length AS to_members,
           own_length - 2 * coalesce(dot, 0) + coalesce(mean_length, 0) AS to_mean
    FROM (SELECT seq, own_length, a.topic_cluster AS own,
                 unnest((SELECT list(c.topic_cluster) FROM clusters c)) AS topic_cluster
          FROM assigned a JOIN lengths USING (seq))
    JOIN clusters USING (topic_cluster) LEFT JOIN mean_lengths USING (topic_cluster)
    LEFT JOIN mean_dots USING (seq, topic_cluster)),
sides AS (
    SELECT own, max(to_mean) FILTER (own = topic_cluster) AS to_own_mean,
           max(to_members * members / nullif(members - 1, 0)) FILTER (own = topic_cluster) AS a,
           min(to_members) FILTER (own <> topic_cluster) AS b
    FROM gaps GROUP BY seq, own)
SELECT own AS topic_cluster, count(*) AS member_count,
       avg(coalesce(CASE WHEN greatest(a, b) >= 1e-12 THEN (b - a) / greatest(a, b) END, 0))
           AS mean_silhouette,
       sum(to_own_mean) AS inertia
FROM sides GROUP BY own"""
