"""DuckDB SQL for those results of `linkstrata.queries.exports` that need no XML parser."""

REVISION_EXPLODE = """
    SELECT id, title, entry.id AS revision_id, entry."timestamp" AS "timestamp",
           entry.text._value AS text
    FROM (SELECT id, title, unnest(revision) AS entry FROM history_updates)"""

DUPLICATE_TITLES = """
    SELECT lower(title) AS name, count(*) AS count FROM history_updates
    GROUP BY 1 HAVING count(*) > 1"""

SANITIZE_XML_TEMPLATE = r"""
    regexp_replace("{0}", '[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]', chr(65533), 'g')
    AS "{0}" """

REVISIONS_TO_DUMP = f"""
    SELECT DISTINCT revision_id, id, {SANITIZE_XML_TEMPLATE.format("title")}, {SANITIZE_XML_TEMPLATE.format("timestamp")},
           {SANITIZE_XML_TEMPLATE.format("text")}
    FROM page_revisions"""
