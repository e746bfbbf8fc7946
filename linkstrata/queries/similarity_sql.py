"""DuckDB SQL for the exact results of `linkstrata.queries.similarity`."""

from linkstrata.queries.links_sql import WITH_LINKS

# CTEs to append to a WITH clause that defines pairs(id, revision_year, other_id, other_year).
PAIR_SCORES = """counts AS (
        SELECT id, revision_year, term, count(*) AS n
        FROM (SELECT id, revision_year, unnest(token_clean) AS term FROM page_snapshots)
        GROUP BY ALL
    ), profiles AS (
        SELECT id, revision_year, norm,
               list_distinct([lower(s) FOR s IN token_clean]) AS words,
               list_distinct([lower(s) FOR s IN connected_pages]) AS targets
        FROM page_snapshots
        LEFT JOIN (SELECT id, revision_year, sqrt(sum(n * n)) AS norm FROM counts GROUP BY ALL)
            USING (id, revision_year)
    ), pair_terms AS MATERIALIZED (
        SELECT * FROM pairs JOIN counts USING (id, revision_year)
    ), dots AS (
        SELECT a.id, a.revision_year, a.other_id, sum(a.n * b.n) AS dot
        FROM pair_terms a
        JOIN counts b ON b.id = a.other_id AND b.revision_year = a.other_year AND b.term = a.term
        GROUP BY ALL
    ), scores AS (
        SELECT p.*,
               len(list_intersect(a.words, b.words))
                   / nullif(len(list_distinct(a.words || b.words)), 0) AS jaccard_similarity,
               len(list_intersect(a.targets, b.targets))
                   / nullif(len(list_distinct(a.targets || b.targets)), 0) AS link_similarity,
               coalesce(dot, 0) / (a.norm * b.norm) AS cosine_similarity,
               0.2 * jaccard_similarity + 0.2 * cosine_similarity
                   + 0.6 * link_similarity AS similarity
        FROM pairs p LEFT JOIN dots USING (id, revision_year, other_id)
        JOIN profiles a ON a.id = p.id AND a.revision_year = p.revision_year
        JOIN profiles b ON b.id = p.other_id AND b.revision_year = p.other_year
    )"""
SCORES = "jaccard_similarity, link_similarity, cosine_similarity, similarity"

WITH_SCORED_EDGES = f"""{WITH_LINKS}, pairs AS (
        SELECT src AS id, revision_year, dst AS other_id, revision_year AS other_year FROM links
    ), {PAIR_SCORES}, scored AS (
        SELECT e.*, {SCORES} FROM edges e JOIN scores s
          ON s.id = e.id AND s.revision_year = e.revision_year AND s.other_id = e.id_linked
    )"""

EDGE_SIMILARITY = f"{WITH_SCORED_EDGES} SELECT * FROM scored"

SIMILARITY_BY_YEAR = f"""{WITH_SCORED_EDGES}
    SELECT revision_year, count(*) AS edges, count(similarity) AS scored_edges,
           avg(jaccard_similarity) AS mean_jaccard, avg(link_similarity) AS mean_link,
           avg(cosine_similarity) AS mean_cosine, avg(similarity) AS mean_similarity,
           max(similarity) AS max_similarity
    FROM scored GROUP BY revision_year"""

LINK_SIMILARITY_DRIFT = f"""{WITH_SCORED_EDGES}
    SELECT id AS src, other_id AS dst, count(*)::INT AS scored_years,
           min(revision_year) AS first_year, max(revision_year) AS last_year,
           arg_min(similarity, revision_year) AS first_similarity,
           arg_max(similarity, revision_year) AS last_similarity,
           min(similarity) AS min_similarity, avg(similarity) AS mean_similarity,
           max(similarity) AS max_similarity
    FROM scores WHERE similarity IS NOT NULL GROUP BY id, other_id HAVING count(*) >= 2"""

TOP_RELATED_PAGES = f"""{WITH_SCORED_EDGES}
    SELECT id, revision_year,
           (row_number() OVER (PARTITION BY id, revision_year
                               ORDER BY round(similarity, 9) DESC, id_linked))::INT AS position,
           id_linked, title_linked, similarity
    FROM (SELECT DISTINCT * EXCLUDE (linked_page) FROM scored WHERE similarity IS NOT NULL)
    QUALIFY position <= 5"""

PAGE_CONTENT_DRIFT = f"""
    WITH pairs AS (
        SELECT id, revision_year, id AS other_id, lag(revision_year) OVER page AS other_year,
               lag(revision_id) OVER page <> revision_id AS edited
        FROM page_snapshots WINDOW page AS (PARTITION BY id ORDER BY revision_year)
    ), {PAIR_SCORES}
    SELECT id, revision_year, other_year AS previous_year, edited, {SCORES} FROM scores"""

SQL_SIMILARITY_FUNCTIONS = f"""
    WITH pairs AS (
        SELECT id, revision_year, other_id, revision_year AS other_year
        FROM page_snapshots
        JOIN (SELECT revision_year, min(id) AS other_id FROM page_snapshots
              WHERE lower(title) = 'velmora' GROUP BY ALL) USING (revision_year)
    ), {PAIR_SCORES}
    SELECT id, revision_year, {SCORES} FROM scores"""
