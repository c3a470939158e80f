"""DuckDB reference SQL for the term queries."""

from reviewlytics.queries.cleaning_sql import (
    CLEANED_CTES,
    build_documents_cte,
    build_words_subquery,
)
from reviewlytics.queries.shared_sql import normalize_text

# Depends on the ``documents`` CTE.
TERM_COUNT_CTES = """
pieces AS (
    SELECT seq, piece, lead(piece) OVER (PARTITION BY seq ORDER BY place) AS next_piece
    FROM (SELECT seq, generate_subscripts(string_split(review_processed, ' '), 1) AS place,
                 unnest(string_split(review_processed, ' ')) AS piece FROM documents)
    WHERE length(piece) >= 2),
counts AS MATERIALIZED (
    SELECT seq, term, ngram, count(*)::INTEGER AS term_count
    FROM (SELECT seq, piece AS term, 1 AS ngram FROM pieces
          UNION ALL SELECT seq, piece || ' ' || next_piece, 2 FROM pieces)
    WHERE term IS NOT NULL GROUP BY seq, term, ngram)"""

# Depends on the ``counts`` and ``vocabulary`` CTEs.
TFIDF_CTE = """
weights AS MATERIALIZED (
    SELECT seq, term,
           term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY seq)) AS weight
    FROM counts JOIN vocabulary USING (term))"""

# Depends on the ``clean`` CTE.
VECTORIZATION_CTES = f"""{build_documents_cte("clean")}, {TERM_COUNT_CTES},
vocabulary AS MATERIALIZED (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index,
           count(*) AS doc_freq,
           ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term
    HAVING count(*) >= 5 AND 100 * count(*) <= 85 * (SELECT count(*) FROM documents)),
{TFIDF_CTE}"""

DOMAIN_WORDS = f"""
WITH {CLEANED_CTES},
names AS (SELECT DISTINCT {normalize_text("bank_name")} AS name FROM apps),
reasons AS (
    SELECT unnest(['bank', 'mobile', 'app', 'next']) AS word, 1 AS place, 'generic' AS reason
    UNION ALL SELECT unnest(string_split({normalize_text("bank")}, ' ')), 2, 'code' FROM apps
    UNION ALL SELECT word, 3, 'name'
    FROM (SELECT name, unnest(string_split(name, ' ')) AS word FROM names)
    GROUP BY word HAVING count(DISTINCT name) = 1)
SELECT word, arg_min(reason, place) AS reason, count(DISTINCT seq) AS review_count
FROM reasons LEFT JOIN {build_words_subquery("clean")} USING (word) WHERE length(word) >= 3 GROUP BY word"""

THEME_WORDS = f"WITH {CLEANED_CTES}, {VECTORIZATION_CTES} SELECT * FROM documents"
TERM_COUNTS = f"WITH {CLEANED_CTES}, {VECTORIZATION_CTES} SELECT * FROM counts"
VOCABULARY = f"WITH {CLEANED_CTES}, {VECTORIZATION_CTES} SELECT * FROM vocabulary"
TERM_WEIGHTS = f"WITH {CLEANED_CTES}, {VECTORIZATION_CTES} SELECT * FROM weights"

# Exact counterparts of the two approximate queries.
VOCABULARY_SIZES = f"""
WITH {CLEANED_CTES}, {VECTORIZATION_CTES}
SELECT if(grouping(bank) = 1, 'all', 'bank') AS scope, bank, ngram, sum(term_count) AS occurrences,
       count(DISTINCT term) AS distinct_terms
FROM counts JOIN clean USING (seq) GROUP BY GROUPING SETS ((bank, ngram), (ngram))"""

PHRASE_COUNTS = f"""
WITH {CLEANED_CTES}, {VECTORIZATION_CTES}
SELECT term AS phrase, sum(term_count) AS occurrences FROM counts WHERE ngram = 2 GROUP BY term"""
