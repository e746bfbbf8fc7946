"""DuckDB SQL for the results of `linkstrata.queries.revisions`."""

# Column expressions for revisions. DuckDB's \s does not match the vertical tab.
EDIT_TIME = r"""
    CASE WHEN regexp_full_match(trim("timestamp", ' '),
                                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
         THEN try_strptime(trim("timestamp", ' '), '%Y-%m-%dT%H:%M:%SZ') END"""
TEXT_CLEAN = r"regexp_replace(lower(coalesce(text, '')), '[^\w\s\x0B]', '', 'g')"
LINK_STRINGS = r"""
    list_sort(list_distinct(flatten([
        string_split(rtrim(inside, '|'), '|')
        FOR inside IN regexp_extract_all(coalesce(text, ''), '\[\[([\w|\s\x0B]+)\]\]', 1)
        IF rtrim(inside, '|') <> ''])))"""

WITH_EDITS = f"""
    WITH revisions AS (
        SELECT *, {EDIT_TIME} AS edit_time, {LINK_STRINGS} AS links
        FROM (SELECT DISTINCT * FROM page_revisions)
    ), edits AS (
        SELECT * FROM revisions WHERE edit_time IS NOT NULL
    ), current_edits AS (
        SELECT * FROM edits
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY edit_time DESC, revision_id DESC) = 1
    )"""

YEAR_END_STATES = """
    SELECT id, title, revision_year, revision_id, edit_time::DATE AS revision_date,
           length(text)::INT AS text_chars
    FROM edits
    JOIN (SELECT DISTINCT year(edit_time)::INT AS revision_year FROM edits)
      ON year(edit_time) <= revision_year AND revision_year BETWEEN 2000 AND 2018
    QUALIFY row_number() OVER (PARTITION BY id, title, revision_year
                               ORDER BY edit_time DESC, revision_id DESC) = 1"""

REVISION_TIMES = f"""{WITH_EDITS}
    SELECT revision_id, edit_time, edit_time::DATE AS revision_date,
           year(edit_time)::INT AS revision_year, coalesce(epoch_ms(edit_time), 0) AS epoch_ms,
           coalesce(edit_time::DATE, DATE '1970-01-01') AS epoch_date
    FROM revisions"""

REVISIONS_PER_YEAR = f"""
    SELECT revision_year, count(*) AS revisions, count(DISTINCT revision_id) AS distinct_revisions,
           coalesce(revision_year BETWEEN 2000 AND 2018, false) AS is_snapshot_year
    FROM (SELECT revision_id, year({EDIT_TIME})::INT AS revision_year FROM page_revisions)
    GROUP BY revision_year"""

REVISION_FEED_AUDIT = f"""
    SELECT date_trunc('month', published)::DATE AS month_start, count(*) AS row_count,
           count(DISTINCT revision_id) AS revisions,
           count(DISTINCT revision_id) FILTER (edit_time IS NULL) AS undated,
           count(DISTINCT revision_id) FILTER (text IS NULL) AS hidden,
           count(DISTINCT revision_id) FILTER (published > edit_time + INTERVAL 24 HOUR) AS late,
           count(DISTINCT revision_id) FILTER (year(published) > year(edit_time)) AS missed_snapshot
    FROM (SELECT *, {EDIT_TIME} AS edit_time, make_timestamp(epoch_us(published_at)) AS published
          FROM page_revisions)
    GROUP BY 1"""

LATEST_REVISION = f"""{WITH_EDITS}
    SELECT id, title, revision_id, edit_time, text FROM edits WHERE year(edit_time) <= 2010
    QUALIFY row_number() OVER (PARTITION BY id, title
                               ORDER BY edit_time DESC, revision_id DESC) = 1"""

YEARLY_SNAPSHOTS = f"{WITH_EDITS} {YEAR_END_STATES}"

REVISION_UPSERT = """
    WITH entries AS (
        SELECT entry.id AS revision_id, id, title, entry."timestamp" AS "timestamp",
               entry.text._value AS text
        FROM (SELECT id, title, unnest(revision) AS entry FROM history_updates)
    ), incoming AS (
        SELECT * FROM entries WHERE revision_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY revision_id
            ORDER BY id DESC, title DESC, "timestamp" DESC NULLS LAST, text DESC NULLS LAST) = 1
    )
    SELECT revision_id, coalesce(s.id, i.id) AS id, coalesce(s.title, i.title) AS title,
           if(s.id IS NULL, i."timestamp", s."timestamp") AS "timestamp",
           if(i.id IS NULL, s.text, i.text) AS text,
           CASE WHEN s.id IS NULL THEN 'inserted'
                WHEN i.id IS NOT NULL AND i.text IS DISTINCT FROM s.text THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT * FROM page_revisions) s FULL JOIN incoming i USING (revision_id)"""

SNAPSHOT_REFRESH = f"""
    SELECT id, title, revision_year, n.revision_id, n.text_chars,
           CASE WHEN o.revision_id IS NULL THEN 'inserted'
                WHEN o.revision_id <> n.revision_id
                  OR o.text_chars IS DISTINCT FROM n.text_chars THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (WITH edits AS (SELECT *, {EDIT_TIME} AS edit_time FROM ({REVISION_UPSERT}))
          {YEAR_END_STATES}) n
    LEFT JOIN ({YEARLY_SNAPSHOTS}) o USING (id, title, revision_year)"""

LINK_EXTRACT = f"""{WITH_EDITS}
    SELECT revision_id, unnest(links) AS linked_page, unnest(range(len(links)))::INT AS link_index
    FROM revisions"""

LINK_MARKUP_AUDIT = rf"""{WITH_EDITS}
    SELECT year(edit_time)::INT AS revision_year,
           CASE WHEN regexp_full_match(inside, '[\w|\s\x0B]+') THEN 'extracted'
                WHEN contains(inside, ':') THEN 'namespace'
                WHEN contains(inside, '#') THEN 'section'
                WHEN strlen(inside) > length(inside) THEN 'non_ascii'
                ELSE 'punctuation' END AS kind,
           count(*) AS occurrences, count(DISTINCT revision_id) AS revisions
    FROM (SELECT revision_id, edit_time,
                 unnest(regexp_extract_all(text, '\[\[([^\[\]]+)\]\]', 1)) AS inside FROM edits)
    GROUP BY 1, 2"""

LINK_CHANGE_LOG = f"""{WITH_EDITS}, steps AS (
        SELECT revision_id, id, edit_time, links,
               lag(links, 1, []) OVER (PARTITION BY id ORDER BY edit_time, revision_id) AS earlier
        FROM edits WHERE text IS NOT NULL
    )
    SELECT revision_id, linked_page, id, edit_time,
           if(list_contains(links, linked_page), 'added', 'removed') AS action
    FROM (SELECT *, unnest(list_distinct(links || earlier)) AS linked_page FROM steps)
    WHERE list_contains(links, linked_page) <> list_contains(earlier, linked_page)"""

LINK_LABEL_DICTIONARY = rf"""{WITH_EDITS}, uses AS (
        SELECT id, lower(trim(regexp_extract(inside, '^[^#|]*'), ' ')) AS name,
               lower(trim(regexp_extract(inside, '\|([^|]*)$', 1), ' ')) AS piped
        FROM (SELECT id, unnest(regexp_extract_all(text, '\[\[([^\[\]]+)\]\]', 1)) AS inside
              FROM current_edits)
    ), senses AS (
        SELECT if(piped = '', name, piped) AS label, target_id, count(*) AS occurrences,
               count(DISTINCT id) AS linking_pages
        FROM uses
        JOIN (SELECT lower(title) AS name, min(id) AS target_id FROM current_edits GROUP BY 1)
          USING (name)
        WHERE name <> '' AND id <> target_id GROUP BY 1, 2
    )
    SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY label) AS share FROM senses"""

IDENTITY_REVERTS = f"""{WITH_EDITS}, numbered AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY edit_time, revision_id) AS n
        FROM edits WHERE text IS NOT NULL
    ), repeats AS (
        SELECT *, lag(n) OVER same AS restored_n, lag(revision_id) OVER same AS restored_id
        FROM numbered WINDOW same AS (PARTITION BY id, text ORDER BY n)
    )
    SELECT r.revision_id, r.id, r.restored_id AS restored_revision_id, r.n - u.n AS undone,
           date_diff('second', u.edit_time, r.edit_time) AS seconds_standing,
           year(u.edit_time) <> year(r.edit_time) AS crosses_year_end
    FROM repeats r JOIN numbered u ON u.id = r.id AND u.n = r.restored_n + 1 AND u.n < r.n"""

REDIRECT_RESOLUTION = rf"""{WITH_EDITS}, named AS (
        SELECT id, lower(title) AS name,
               CASE WHEN regexp_matches(text, '(?i)^#redirect *\[\[[^\[\]]*\]\]')
                    THEN lower(trim(regexp_extract(text, '\[\[([^\]#|]*)', 1), ' ')) END AS target
        FROM current_edits
    ), steps AS (
        SELECT id, target, (SELECT min(t.id) FROM named t WHERE t.name = p.target) AS next_id
        FROM named p
    ), ends AS (
        WITH RECURSIVE walk(id, target, here, trail) AS (
            SELECT id, target, next_id, [id] FROM steps WHERE target IS NOT NULL
            UNION ALL
            SELECT w.id, w.target, s.next_id, list_append(w.trail, s.id)
            FROM walk w JOIN steps s ON s.id = w.here
            WHERE s.target IS NOT NULL AND NOT list_contains(w.trail, s.id)
        )
        SELECT *, CASE WHEN here IS NULL THEN 'broken' WHEN list_contains(trail, here) THEN 'loop'
                       ELSE 'resolved' END AS status
        FROM walk QUALIFY row_number() OVER (PARTITION BY id ORDER BY len(trail) DESC) = 1
    )
    SELECT id, target, status, if(status = 'resolved', here, NULL) AS final_id,
           if(status = 'resolved', len(trail), NULL)::INT AS hops
    FROM ends"""

APPROX_FREQUENT_LINKS = f"""{WITH_EDITS}
    SELECT name, count(*) AS mentions, (sum(count(*)) OVER ())::BIGINT AS total_mentions
    FROM (SELECT unnest(list_distinct([lower(link) FOR link IN links])) AS name FROM revisions)
    GROUP BY name QUALIFY 1000 * mentions >= total_mentions"""

SQL_REVISION_FUNCTIONS = f"""{WITH_EDITS}
    SELECT revision_id, {TEXT_CLEAN} AS text_clean,
           coalesce(array_to_string(revisions.links, '|'), '') AS links,
           len(revisions.links)::INT AS link_count, coalesce(epoch_ms(edit_time), 0) AS epoch_ms,
           coalesce(edit_time::DATE, DATE '1970-01-01') AS epoch_date
    FROM revisions"""
