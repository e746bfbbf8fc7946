"""DuckDB SQL for the results of `linkstrata.queries.links`."""

WITH_LINKS = """
    WITH entries AS (
        SELECT id, revision_year, title, unnest(connected_pages) AS linked_page FROM page_snapshots
    ), edges AS (
        SELECT e.id, e.revision_year, e.linked_page, t.id AS id_linked, e.title,
               t.title AS title_linked
        FROM entries e JOIN page_snapshots t
          ON t.revision_year = e.revision_year AND lower(t.title) = lower(e.linked_page)
        WHERE t.id <> e.id
    ), unresolved AS (
        SELECT * FROM entries e ANTI JOIN page_snapshots t
          ON t.revision_year = e.revision_year AND lower(t.title) = lower(e.linked_page)
    ), links AS (
        SELECT DISTINCT revision_year, id AS src, id_linked AS dst FROM edges
    ), calendar AS (
        SELECT revision_year, lag(revision_year) OVER (ORDER BY revision_year) AS previous_year,
               row_number() OVER (ORDER BY revision_year) AS place,
               revision_year = max(revision_year) OVER () AS is_newest
        FROM page_snapshots GROUP BY revision_year
    )"""

WITH_LINK_SNAPSHOTS = WITH_LINKS.replace("page_snapshots", "link_snapshots")

PAGE_VERTICES = "SELECT DISTINCT id, lower(title) AS name FROM page_snapshots"

LINK_EXPLODE = f"{WITH_LINKS} SELECT * FROM entries"

LINK_RESOLVE = f"{WITH_LINKS} SELECT * FROM edges"

LINKS_PER_YEAR = (
    f"{WITH_LINKS} SELECT revision_year, count(*) AS count FROM edges GROUP BY ALL"
)

LINKS_PER_PAGE = (
    f'{WITH_LINKS} SELECT id, title, count(*) AS "years" FROM edges GROUP BY ALL'
)

LINKS_PER_PAGE_YEAR = f"""{WITH_LINKS}
    SELECT id, revision_year, title, count(*) AS number_of_links FROM edges GROUP BY ALL"""

DISTINCT_LINK_TARGETS = f"{WITH_LINKS} SELECT DISTINCT linked_page FROM entries"

PAGE_LINK_TARGETS = f"{DISTINCT_LINK_TARGETS} WHERE lower(title) = 'velmora'"

PAGE_DEGREES = f"""{WITH_LINKS}
    SELECT *, CASE WHEN in_degree + out_degree = 0 THEN 'isolated' WHEN in_degree = 0 THEN 'orphan'
                   WHEN out_degree = 0 THEN 'dead_end' ELSE 'linked' END AS status
    FROM (SELECT id, revision_year, title,
                 (SELECT count(*) FROM links l
                  WHERE l.revision_year = p.revision_year AND l.dst = p.id) AS in_degree,
                 (SELECT count(*) FROM links l
                  WHERE l.revision_year = p.revision_year AND l.src = p.id) AS out_degree,
                 (SELECT count(*) FROM links l JOIN links r
                    ON r.revision_year = l.revision_year AND r.src = l.dst AND r.dst = l.src
                  WHERE l.revision_year = p.revision_year AND l.src = p.id) AS mutual_degree
          FROM page_snapshots p)"""

GRAPH_GROWTH_BY_YEAR = f"""{WITH_LINKS}
    SELECT revision_year, count(*) AS pages,
           (SELECT count(*) FROM entries e WHERE e.revision_year = d.revision_year) AS entries,
           (SELECT count(*) FROM unresolved u
            WHERE u.revision_year = d.revision_year) AS unresolved_entries,
           sum(out_degree)::BIGINT AS links, sum(mutual_degree)::BIGINT AS mutual_links,
           count(*) FILTER (in_degree = 0) AS orphans,
           count(*) FILTER (out_degree = 0) AS dead_ends,
           max(in_degree) AS max_in_degree, avg(out_degree) AS mean_degree
    FROM ({PAGE_DEGREES}) d GROUP BY revision_year"""

WANTED_PAGES = f"""{WITH_LINKS}
    SELECT *, (SELECT min(p.revision_year) FROM page_snapshots p
               WHERE lower(p.title) = w.name AND p.revision_year > w.revision_year) AS created_year
    FROM (SELECT revision_year, lower(linked_page) AS name, count(DISTINCT id) AS linking_pages
          FROM unresolved WHERE linked_page <> '' GROUP BY ALL) w"""

SNAPSHOT_TURNOVER = f"""{WITH_LINKS}
    SELECT c.revision_year, count(*) AS pages, count(*) - count(o.id) AS added,
           (SELECT count(*) FROM page_snapshots p WHERE p.revision_year = c.previous_year)
               - count(o.id) AS removed,
           count(*) FILTER (n.revision_id <> o.revision_id) AS edited,
           count(*) FILTER (n.revision_id = o.revision_id) AS carried,
           count(*) FILTER (n.title <> o.title) AS renamed
    FROM calendar c JOIN page_snapshots n USING (revision_year)
    LEFT JOIN page_snapshots o ON o.id = n.id AND o.revision_year = c.previous_year
    GROUP BY c.revision_year, c.previous_year"""

LINK_CHURN_BY_YEAR = f"""{WITH_LINKS}
    SELECT c.revision_year, count(n.src) AS links, count(o.src) AS kept,
           count(n.src) - count(o.src) AS added,
           count(n.src) FILTER (s.id IS NULL OR t.id IS NULL) AS added_with_page,
           (SELECT count(*) FROM links l WHERE l.revision_year = c.previous_year)
               - count(o.src) AS removed
    FROM calendar c LEFT JOIN links n USING (revision_year)
    LEFT JOIN links o ON o.revision_year = c.previous_year AND o.src = n.src AND o.dst = n.dst
    LEFT JOIN page_snapshots s ON s.revision_year = c.previous_year AND s.id = n.src
    LEFT JOIN page_snapshots t ON t.revision_year = c.previous_year AND t.id = n.dst
    GROUP BY c.revision_year, c.previous_year"""

UNLINKED_MENTIONS = r"""
    WITH pages AS (
        SELECT revision_year, id, title, list_filter(token_clean, lambda w: w <> '') AS words,
               list_transform(connected_pages, lambda entry: lower(entry)) AS linked,
               list_filter(
                   regexp_split_to_array(
                       regexp_replace(lower(title), '[^\w\s\x0B]', '', 'g'), '[\s\x0B]'),
                   lambda w: w <> '' AND NOT list_contains(stop_list, w)) AS phrase
        FROM page_snapshots, (SELECT coalesce(list(word), []) AS stop_list FROM stop_words)
    ), places AS (
        SELECT revision_year, id, unnest(words) AS word, unnest(range(len(words))) + 1 AS place
        FROM pages
    )
    SELECT p.revision_year, p.id, t.id AS target_id, t.title AS target_title,
           count(*) AS mentions, min(place)::INT AS first_position
    FROM places w
    JOIN pages t ON t.revision_year = w.revision_year AND t.phrase[1] = w.word
    JOIN pages p ON p.revision_year = w.revision_year AND p.id = w.id
    WHERE p.words[place : place + len(t.phrase) - 1] = t.phrase
      AND t.id <> p.id AND NOT list_contains(p.linked, lower(t.title))
    GROUP BY ALL"""

BROKEN_LINKS = f"""{WITH_LINK_SNAPSHOTS}
    SELECT DISTINCT lower(u.linked_page) AS name, u.revision_year, u.id, o.id AS former_id,
           if(n.id IS NULL, 'removed', 'renamed') AS cause, n.title AS new_title
    FROM unresolved u JOIN calendar c USING (revision_year)
    JOIN link_snapshots o
      ON o.revision_year = c.previous_year AND lower(o.title) = lower(u.linked_page)
    LEFT JOIN link_snapshots n ON n.revision_year = u.revision_year AND n.id = o.id"""

CAPTURED_LINKS = f"""{WITH_LINK_SNAPSHOTS}, bearers AS (
        SELECT lower(title) AS name, revision_year, list(id) AS ids FROM link_snapshots GROUP BY ALL
    ), handovers AS (
        SELECT n.name, c.revision_year, c.previous_year,
               list_min([i FOR i IN o.ids IF NOT list_contains(n.ids, i)]) AS former_id,
               list_min([i FOR i IN n.ids IF NOT list_contains(o.ids, i)]) AS new_id
        FROM bearers n JOIN calendar c USING (revision_year)
        JOIN bearers o ON o.name = n.name AND o.revision_year = c.previous_year
    )
    SELECT DISTINCT name, h.revision_year, e.id, former_id, new_id, f.title AS new_title
    FROM handovers h
    JOIN entries e ON e.revision_year = h.revision_year AND lower(e.linked_page) = name
    JOIN entries b ON b.revision_year = previous_year AND lower(b.linked_page) = name
    LEFT JOIN link_snapshots f ON f.revision_year = h.revision_year AND f.id = former_id
    WHERE b.id = e.id AND former_id IS NOT NULL AND new_id IS NOT NULL"""

LINK_LIFESPANS = f"""{WITH_LINKS}
    SELECT src, dst, min(revision_year) AS first_year, max(revision_year) AS last_year,
           count(*)::INT AS snapshots, bool_or(is_newest) AS is_current
    FROM (SELECT *, place - row_number() OVER (PARTITION BY src, dst ORDER BY place) AS run
          FROM links JOIN calendar USING (revision_year))
    GROUP BY src, dst, run"""
