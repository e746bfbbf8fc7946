"""DuckDB SQL for the exact results of `linkstrata.queries.text`."""

from linkstrata.queries.revisions_sql import TEXT_CLEAN, WITH_EDITS

# CTEs to append to a WITH clause that defines texts(doc, text).
TEXT_FEATURES = rf"""cleaned AS (
        SELECT doc, {TEXT_CLEAN} AS text_clean FROM texts
    ), tokenized AS (
        SELECT *, CASE WHEN regexp_full_match(text_clean, '[\s\x0B]+') THEN []
                       ELSE string_split(
                           rtrim(regexp_replace(text_clean, '[\s\x0B]', ' ', 'g'), ' '), ' ')
                  END AS tokens
        FROM cleaned
    ), kept AS (
        SELECT * FROM (SELECT doc, unnest(tokens) AS term, unnest(range(len(tokens))) AS place
                       FROM tokenized)
        WHERE term NOT IN (SELECT word FROM stop_words)
    ), features AS (
        SELECT doc, text_clean, len(tokens)::INT AS token_count,
               coalesce(n, 0)::INT AS clean_count, coalesce(joined, '') AS clean_tokens
        FROM tokenized
        LEFT JOIN (SELECT doc, count(*) AS n, string_agg(term, ' ' ORDER BY place) AS joined
                   FROM kept GROUP BY doc) USING (doc)
    ), fitted AS (
        SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
               count(*) AS term_count, count(DISTINCT doc) AS doc_count
        FROM kept GROUP BY term QUALIFY term_index < 262144
    ), vectors AS (
        SELECT doc,
               coalesce(string_agg(term_index || ':' || n, ' ' ORDER BY term_index), '') AS pairs,
               count(n)::INT AS vector_terms, coalesce(sqrt(sum(n * n)), 0) AS vector_norm
        FROM texts
        LEFT JOIN (SELECT doc, term_index, count(*) AS n FROM kept JOIN fitted USING (term)
                   GROUP BY ALL) USING (doc)
        GROUP BY doc
    )"""

WITH_REVISION_FEATURES = f"""{WITH_EDITS},
    texts AS (SELECT revision_id AS doc, text FROM revisions), {TEXT_FEATURES}"""

WITH_PAGE_TERMS = """
    WITH page_terms AS (
        SELECT id, revision_year, term, count(*) AS term_count
        FROM (SELECT id, revision_year, unnest(token_clean) AS term FROM page_snapshots)
        WHERE term <> '' GROUP BY ALL
    ), year_terms AS (
        SELECT revision_year, term, count(*) AS doc_count FROM page_terms GROUP BY ALL
    ), calendar AS (
        SELECT revision_year, count(*) AS n,
               lag(revision_year) OVER (ORDER BY revision_year) AS previous_year
        FROM page_snapshots GROUP BY revision_year
    )"""

REVISION_TOKENS = f"""{WITH_REVISION_FEATURES}
    SELECT doc AS revision_id, text_clean, token_count, clean_count, clean_tokens FROM features"""

VOCABULARY = f"{WITH_REVISION_FEATURES} SELECT * FROM fitted"

TERM_VECTORS = f"""{WITH_REVISION_FEATURES}
    SELECT doc AS revision_id, pairs AS term_vector, vector_terms, vector_norm FROM vectors"""

DOCUMENT_TEXT_FEATURES = f"""
    WITH texts AS (SELECT doc_id AS doc, text FROM documents), {TEXT_FEATURES}
    SELECT doc AS doc_id, token_count, clean_count, vector_terms, vector_norm
    FROM features JOIN vectors USING (doc)"""

PAGE_KEYWORDS = f"""{WITH_PAGE_TERMS}
    SELECT id, revision_year,
           (row_number() OVER (PARTITION BY id, revision_year
                               ORDER BY round(score, 9) DESC, term))::INT AS position,
           term, term_count, doc_count, score
    FROM (SELECT *, term_count * ln((n + 1) / (doc_count + 1)) AS score
          FROM page_terms JOIN year_terms USING (revision_year, term)
          JOIN calendar USING (revision_year))
    QUALIFY position <= 5"""

RISING_TERMS = f"""{WITH_PAGE_TERMS}
    SELECT revision_year,
           (row_number() OVER (PARTITION BY revision_year
                               ORDER BY growth DESC, pages DESC, term))::INT AS position,
           term, pages, previous_pages, growth
    FROM (SELECT t.revision_year, t.term, t.doc_count AS pages,
                 coalesce(p.doc_count, 0) AS previous_pages,
                 (t.doc_count + 1) / (coalesce(p.doc_count, 0) + 1) AS growth
          FROM year_terms t JOIN calendar c USING (revision_year)
          LEFT JOIN year_terms p ON p.revision_year = c.previous_year AND p.term = t.term
          WHERE c.previous_year IS NOT NULL)
    WHERE growth > 1 QUALIFY position <= 50"""
