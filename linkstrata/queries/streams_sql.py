"""DuckDB SQL for the final results of `linkstrata.queries.streams`, computed as a batch."""

from linkstrata.queries.revisions_sql import WITH_EDITS, YEARLY_SNAPSHOTS
from linkstrata.queries.text_sql import WITH_REVISION_FEATURES

STREAM_REVISION_INGEST = f"""{WITH_REVISION_FEATURES}
    SELECT revision_id, id, 'revisions' AS destination, year(edit_time)::INT AS revision_year,
           clean_count, len(links)::INT AS link_count
    FROM edits JOIN features ON doc = revision_id
    UNION ALL BY NAME
    SELECT revision_id, id, 'quarantine' AS destination FROM revisions WHERE edit_time IS NULL"""

STREAM_CURRENT_PAGES = f"""{WITH_EDITS}
    SELECT id, revision_id, title, edit_time, length(text)::INT AS text_chars,
           len(links)::INT AS link_count
    FROM current_edits"""

STREAM_YEARLY_SNAPSHOTS = f"SELECT * EXCLUDE (text_chars) FROM ({YEARLY_SNAPSHOTS})"

STREAM_DAILY_EDITS = f"""{WITH_EDITS}
    SELECT edit_time::DATE AS edit_date, count(*) AS edits, count(DISTINCT id) AS pages,
           count(*) FILTER (text = '') AS blanked
    FROM edits GROUP BY 1"""

STREAM_EDIT_BURSTS = f"""{WITH_EDITS}, gaps AS (
        SELECT id, edit_time, edit_time > lag(edit_time) OVER (PARTITION BY id ORDER BY edit_time)
                                          + INTERVAL 30 MINUTE AS opens
        FROM edits
    )
    SELECT id, min(edit_time) AS burst_start, max(edit_time) AS burst_end, count(*) AS edits
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY edit_time) AS burst
          FROM gaps)
    GROUP BY id, burst HAVING count(*) >= 3"""

STREAM_BACKLINK_COUNTS = f"""{WITH_EDITS}
    SELECT lower(link) AS name, count(DISTINCT id) AS linking_pages
    FROM (SELECT id, unnest(links) AS link FROM current_edits) GROUP BY 1"""
