"""DuckDB SQL for those results of `linkstrata.queries.graph` that need no iteration."""

from linkstrata.queries.links_sql import WITH_LINKS

WITH_NEIGHBOURS = f"""{WITH_LINKS}, neighbours AS (
        SELECT * FROM links UNION SELECT revision_year, dst, src FROM links
    )"""

PAGE_TRIANGLES = f"""{WITH_NEIGHBOURS}, degrees AS (
        SELECT revision_year, src AS id, count(*) AS d FROM neighbours GROUP BY ALL
    ), closed AS (
        SELECT a.revision_year, a.src AS id, count(*) AS t
        FROM neighbours a JOIN neighbours b USING (revision_year, src)
        JOIN neighbours c ON c.revision_year = a.revision_year AND c.src = a.dst AND c.dst = b.dst
        WHERE a.dst < b.dst GROUP BY ALL
    )
    SELECT id, revision_year, coalesce(d, 0) AS degree, coalesce(t, 0) AS triangles,
           2 * coalesce(t, 0) / nullif(d * (d - 1), 0) AS clustering
    FROM page_snapshots LEFT JOIN degrees USING (revision_year, id)
    LEFT JOIN closed USING (revision_year, id)"""

LINK_SUGGESTIONS = f"""{WITH_LINKS}, newest AS (
        SELECT src, dst FROM links JOIN calendar USING (revision_year) WHERE is_newest
    ), word_sets AS (
        SELECT id, list_distinct([lower(s) FOR s IN token_clean]) AS words
        FROM page_snapshots JOIN calendar USING (revision_year) WHERE is_newest
    ), best AS (
        SELECT *, (row_number() OVER (PARTITION BY src ORDER BY paths DESC, dst))::INT AS position
        FROM (SELECT a.src, b.dst, count(*) AS paths FROM newest a JOIN newest b ON a.dst = b.src
              WHERE a.src <> b.dst GROUP BY ALL) ANTI JOIN newest USING (src, dst)
        QUALIFY position <= 5
    )
    SELECT src AS id, position, dst AS candidate_id, paths,
           len(list_intersect(a.words, b.words))
               / nullif(len(list_distinct(a.words || b.words)), 0) AS jaccard_similarity
    FROM best JOIN word_sets a ON a.id = src JOIN word_sets b ON b.id = dst"""

COCITED_PAGES = f"""{WITH_NEIGHBOURS}, citations AS (
        SELECT *, count(*) OVER (PARTITION BY revision_year, dst) AS citers FROM links
    )
    SELECT *, EXISTS (SELECT 1 FROM neighbours n WHERE n.revision_year = p.revision_year
                      AND n.src = p.id_a AND n.dst = p.id_b) AS is_linked
    FROM (SELECT revision_year, a.dst AS id_a, b.dst AS id_b, count(*) AS shared_citers,
                 count(*) / (max(a.citers + b.citers) - count(*)) AS citer_jaccard
          FROM citations a JOIN citations b USING (revision_year, src)
          WHERE a.dst < b.dst GROUP BY 1, 2, 3 HAVING count(*) >= 3) p"""
