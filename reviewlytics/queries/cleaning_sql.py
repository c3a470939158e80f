"""DuckDB reference SQL for the cleaning queries."""

from reviewlytics.queries.shared_sql import (
    parse_timestamp,
    normalize_text,
    null_if_missing,
)

TYPED_CTE = rf"""
typed AS (
    SELECT *, {null_if_missing("raw_rating")} IS NOT NULL AND rating IS NULL AS bad_rating,
              {null_if_missing("raw_date")} IS NOT NULL AND date IS NULL AS bad_date
    FROM (
        SELECT r.seq, {null_if_missing("r.review")} AS review,
               CASE WHEN regexp_full_match(r.rating, ' *[+-]?[0-9]{{1,9}}(\.0+)? *')
                    THEN TRY_CAST(r.rating AS DOUBLE)::INTEGER END AS rating,
               {parse_timestamp("r.date")} AS date, {null_if_missing("r.bank")} AS bank,
               {null_if_missing("r.source")} AS source, r.rating AS raw_rating, r.date AS raw_date
        FROM raw_reviews r))"""

CLEANED_CTES = f"""{TYPED_CTE},
deduplicated AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY review, bank, rating ORDER BY seq) = 1),
clean AS MATERIALIZED (
    SELECT seq, bank, source, date, rating, {normalize_text("d.review")} AS review
    FROM deduplicated d WHERE d.review IS NOT NULL AND rating IS NOT NULL AND date IS NOT NULL)"""


def build_words_subquery(relation: str) -> str:
    """Build a subquery that explodes normalized ``review`` text into ``(seq, word_no, word)``."""
    return f"""(SELECT * FROM (
        SELECT seq, generate_subscripts(string_split(review, ' '), 1)::INTEGER AS word_no,
               unnest(string_split(review, ' ')) AS word FROM {relation}) WHERE word <> '')"""


def build_documents_cte(relation: str) -> str:
    """Build the ``documents`` CTE from a relation with normalized ``review`` text."""
    return f"""
documents AS MATERIALIZED (
    SELECT seq, string_agg(coalesce(lemma, word), ' ' ORDER BY word_no) AS review_processed,
           count(*)::INTEGER AS token_count
    FROM {build_words_subquery(relation)} w LEFT JOIN lemmas ON surface = word
    WHERE length(word) >= 3 AND word NOT IN (SELECT s.word FROM stop_words s) GROUP BY seq)"""


TYPED_REVIEWS = f"WITH {TYPED_CTE} SELECT * EXCLUDE (raw_rating, raw_date) FROM typed"

NORMALIZED_TEXTS = (
    f"SELECT seq, {normalize_text('r.review')} AS review FROM raw_reviews r"
)

DROPPED_REVIEWS = f"""
WITH {CLEANED_CTES},
grouped AS (SELECT *, min(seq) OVER (PARTITION BY review, bank, rating) AS first_seq FROM typed)
SELECT seq,
       CASE WHEN first_seq < seq THEN 'duplicate' WHEN g.review IS NULL THEN 'no_review'
            WHEN bad_rating THEN 'bad_rating' WHEN g.rating IS NULL THEN 'no_rating'
            WHEN bad_date THEN 'bad_date' ELSE 'no_date' END AS reason,
       nullif(first_seq, seq) AS duplicate_of, r.review, r.rating, r.date, r.bank
FROM grouped g JOIN raw_reviews r USING (seq) ANTI JOIN clean USING (seq)"""

DUPLICATE_GROUPS = f"""
WITH {TYPED_CTE}
SELECT min(seq) AS first_seq, review, bank, rating, count(*) AS copies,
       count(DISTINCT date) AS distinct_dates, min(date) AS first_date, max(date) AS last_date,
       review IS NOT NULL AND rating IS NOT NULL AND arg_min(date IS NULL, seq)
           AND count(date) > 0 AS lost_to_bad_date
FROM typed GROUP BY review, bank, rating HAVING count(*) > 1"""

_MISSING_COUNTS = """count(*) AS row_count, count(*) - count(review) AS missing_review,
    count(*) - count(rating) AS missing_rating, count(*) - count(date) AS missing_date,
    count(*) - count(bank) AS missing_bank, count(*) - count(source) AS missing_source"""

MISSING_DATA = f"""
WITH {CLEANED_CTES}
SELECT *, 100.0::DOUBLE * (missing_review + missing_rating + missing_date + missing_bank
                           + missing_source) / nullif(5 * row_count, 0) AS missing_pct,
       coalesce(missing_pct < 5, false) AS kpi_met
FROM (SELECT 'typed' AS stage, {_MISSING_COUNTS} FROM typed
      UNION ALL SELECT 'deduplicated', {_MISSING_COUNTS} FROM deduplicated
      UNION ALL SELECT 'clean', {_MISSING_COUNTS} FROM clean)"""

STAGE_FUNNEL = f"""
WITH {CLEANED_CTES}, {build_documents_cte("clean")}
SELECT t.bank, count(*) AS raw_count, count(d.seq) AS deduplicated_count,
       count(c.seq) AS clean_count, count(*) FILTER (c.review <> '') AS with_text_count,
       count(k.seq) AS with_tokens_count, count(k.seq) >= 400 AS meets_minimum
FROM typed t LEFT JOIN deduplicated d ON d.seq = t.seq LEFT JOIN clean c ON c.seq = t.seq
     LEFT JOIN documents k ON k.seq = t.seq
GROUP BY t.bank"""
