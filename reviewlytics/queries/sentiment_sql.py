"""DuckDB reference SQL for the sentiment queries."""

from reviewlytics.queries.cleaning_sql import CLEANED_CTES, build_words_subquery


def build_scoring_ctes(relation: str, prefix: str = "") -> str:
    """Build the ``valences`` and ``scored`` CTEs from a ``(seq, review, ...)`` relation."""
    return f"""
{prefix}context AS (
    SELECT seq, word_no, word, coalesce(base, 0) AS base_valence,
           coalesce(lag(lift, 1) OVER earlier, 0) AS lift_1,
           coalesce(lag(lift, 2) OVER earlier, 0) * 0.95 AS lift_2,
           coalesce(lag(lift, 3) OVER earlier, 0) * 0.9 AS lift_3,
           coalesce(bool_or(negates) OVER (earlier ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), false)
               AS negated,
           min(word_no) FILTER (word = 'but') OVER (PARTITION BY seq) AS but_no
    FROM {build_words_subquery(relation)} LEFT JOIN (
        SELECT token, negates, CASE WHEN isfinite(valence) THEN valence END AS base,
               CASE WHEN isfinite(boost) THEN boost END AS lift FROM sentiment_lexicon
    ) ON token = word
    WINDOW earlier AS (PARTITION BY seq ORDER BY word_no)),
{prefix}valences AS MATERIALIZED (
    SELECT seq, word_no, word, base_valence, negated,
           CASE WHEN base_valence > 0 THEN base_valence + lift_1 + lift_2 + lift_3
                ELSE base_valence - lift_1 - lift_2 - lift_3 END
           * CASE WHEN negated THEN -0.74 ELSE 1 END
           * CASE WHEN word_no < but_no THEN 0.5 WHEN word_no > but_no THEN 1.5 ELSE 1 END
               AS valence
    FROM {prefix}context WHERE base_valence <> 0),
{prefix}sums AS (
    SELECT r.*, coalesce(v.s, 0) AS s, coalesce(v.p, 0) AS p, coalesce(v.n, 0) AS n,
           len(string_split(review, ' ')) - coalesce(v.signed, 0) AS u
    FROM {relation} r LEFT JOIN (
        SELECT seq, sum(valence ORDER BY word_no) AS s, sum(valence + 1) FILTER (valence > 0) AS p,
               sum(1 - valence) FILTER (valence < 0) AS n, count(*) FILTER (valence <> 0) AS signed
        FROM {prefix}valences GROUP BY seq) v USING (seq)),
{prefix}scored AS MATERIALIZED (
    SELECT * EXCLUDE (s, p, n, u, compound, side),
           ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][side + 2] AS sentiment_label,
           compound AS compound_score, p / (p + n + u) AS positive_score,
           n / (p + n + u) AS negative_score, u / (p + n + u) AS neutral_score,
           side AS sentiment_numeric
    FROM (SELECT *, round(s / sqrt(s * s + 15), 4) AS compound,
                 (compound >= 0.05)::INTEGER - (compound <= -0.05)::INTEGER AS side
          FROM {prefix}sums))"""


SCORED_CTES = f"""{CLEANED_CTES},
with_text AS (SELECT * FROM clean WHERE review <> ''), {build_scoring_ctes("with_text")}"""

SCORED_REVIEWS = f"WITH {SCORED_CTES} SELECT * FROM scored"

WORD_VALENCES = f"WITH {SCORED_CTES} SELECT * FROM valences"

LABEL_SHARES = f"""
WITH {SCORED_CTES},
counts AS (
    SELECT sentiment_label, count(*) AS review_count, (SELECT count(*) FROM scored) AS total
    FROM scored GROUP BY sentiment_label),
cut AS (
    SELECT *, 1000 * review_count // total AS low, 2 * (1000 * review_count % total) AS rest,
           low + (rest > total OR (rest = total AND low % 2 = 1))::INTEGER AS tenths
    FROM counts)
SELECT sentiment_label, review_count, 100.0::DOUBLE * review_count / total AS share_pct,
       printf('%d.%d%%', tenths // 10, tenths % 10) AS share_text
FROM cut"""

LEGACY_LABEL_COUNTS = f"""
WITH {SCORED_CTES},
legacy AS (
    SELECT seq, bank, CASE WHEN c.review IN ('', 'null') THEN 'nan' ELSE c.review END AS review
    FROM clean c), {build_scoring_ctes("legacy", "legacy_")}
SELECT bank, sentiment_label, count(*) FILTER (is_old) AS legacy_count,
       count(*) FILTER (is_old AND review = 'nan') AS placeholder_count,
       count(*) FILTER (NOT is_old) AS current_count
FROM (SELECT bank, sentiment_label, review, true AS is_old FROM legacy_scored
      UNION ALL SELECT bank, sentiment_label, review, false FROM scored)
GROUP BY bank, sentiment_label"""

RATING_AGREEMENT = f"""
WITH {SCORED_CTES},
grid AS (
    SELECT stars::INTEGER AS rating, unnest(['NEGATIVE', 'NEUTRAL', 'POSITIVE']) AS sentiment_label,
           unnest([-1, 0, 1]) AS side
    FROM range(1, 6) AS scale(stars))
SELECT rating, sentiment_label, count(seq) AS review_count,
       coalesce(100.0::DOUBLE * count(seq) / nullif(sum(count(seq)) OVER (PARTITION BY rating), 0),
                0) AS share_pct,
       sign(rating - 3) = side AS agrees
FROM grid LEFT JOIN scored USING (rating, sentiment_label) GROUP BY rating, sentiment_label, side"""

THRESHOLD_SWEEP = f"""
WITH {SCORED_CTES},
tried AS (
    SELECT (step * 0.05)::DECIMAL(3,2) AS threshold, rating, compound_score::DECIMAL(5,4) AS score,
           (score >= threshold)::INTEGER - (score <= -threshold)::INTEGER AS side
    FROM range(1, 11) AS steps(step) LEFT JOIN scored ON rating BETWEEN 1 AND 5)
SELECT threshold, count(*) FILTER (side = 1) AS positive_count,
       count(*) FILTER (side = 0) AS neutral_count, count(*) FILTER (side = -1) AS negative_count,
       count(*) FILTER (side = sign(rating - 3)) AS agreeing_count,
       agreeing_count / nullif(count(rating), 0) AS accuracy,
       row_number() OVER (ORDER BY agreeing_count DESC, threshold) = 1 AS is_best
FROM tried GROUP BY threshold"""

INFLUENTIAL_WORDS = f"""
WITH {SCORED_CTES}
SELECT bank, direction, row_number() OVER (
           PARTITION BY bank, direction ORDER BY count(*) DESC, word)::INTEGER AS rank_no,
       word, count(*) AS occurrences, count(*) FILTER (negated) AS negated_count,
       sum(valence) AS total_valence
FROM (SELECT *, if(valence > 0, 'up', 'down') AS direction FROM valences WHERE valence <> 0)
     JOIN clean USING (seq)
GROUP BY bank, direction, word QUALIFY rank_no <= 10"""

LEXICON_GAPS = f"""
WITH {CLEANED_CTES}
SELECT word, count(*) AS review_count, avg(rating) AS mean_rating,
       if(avg(rating) < 3, 'negative', 'positive') AS leaning
FROM (SELECT DISTINCT seq, word FROM {build_words_subquery("clean")}) JOIN clean USING (seq)
     ANTI JOIN stop_words USING (word) ANTI JOIN sentiment_lexicon ON token = word
WHERE rating BETWEEN 1 AND 5 AND length(word) >= 3
GROUP BY word HAVING count(*) >= 5 AND abs(sum(rating - 3)) >= count(*)"""

COVERAGE_BY_SCRIPT = rf"""
WITH {SCORED_CTES},
lettered AS (
    SELECT *, [unicode(letter) FOR letter IN regexp_extract_all(review, '\p{{L}}')] AS points,
           len([x FOR x IN points IF x BETWEEN 4608 AND 5023]) AS ethiopic,
           len([x FOR x IN points IF x < 592]) AS latin,
           greatest(ethiopic, latin, len(points) - ethiopic - latin) AS most
    FROM scored)
SELECT bank, CASE most WHEN 0 THEN 'none' WHEN ethiopic THEN 'ethiopic' WHEN latin THEN 'latin'
                       ELSE 'other' END AS script,
       count(*) AS review_count,
       count(*) FILTER (seq NOT IN (SELECT seq FROM valences)) AS unscored_count,
       count(*) FILTER (sentiment_label = 'NEUTRAL') AS neutral_count, avg(rating) AS mean_rating
FROM lettered GROUP BY bank, script"""

# Input data for fitting the polarity and word-weight models.
RATED_TEXTS = f"""
WITH {CLEANED_CTES}
SELECT seq, rating, review FROM clean WHERE review <> '' AND rating BETWEEN 1 AND 5"""
