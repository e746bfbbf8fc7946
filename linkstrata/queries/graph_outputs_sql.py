"""DuckDB SQL for the exact results of `linkstrata.queries.graph_outputs`."""

from linkstrata.queries.links_sql import WITH_LINKS
from linkstrata.queries.similarity_sql import WITH_SCORED_EDGES

GRAPH_TEXT_EXPORT = f"""{WITH_SCORED_EDGES}
    SELECT 'vertex' AS kind, id, lower(arg_max(title, revision_year)) AS name
    FROM page_snapshots GROUP BY id
    UNION ALL BY NAME
    SELECT 'edge' AS kind, id, id_linked AS dst, revision_year, similarity FROM scored"""

GEXF_EXPORT = f"""
    SELECT if(kind = 'vertex', 'node', 'edge') AS element, id, name AS label, dst AS target,
           revision_year, similarity
    FROM ({GRAPH_TEXT_EXPORT})"""

GRAPH_STORE_NODE_UPSERT = """
    SELECT page_id, title, 'Page' AS label,
           CASE WHEN was_stored IS NULL THEN 'created' WHEN incoming THEN 'matched'
                ELSE 'untouched' END AS action
    FROM (SELECT DISTINCT id AS page_id, lower(title) AS title, true AS incoming
          FROM page_snapshots)
    FULL JOIN (SELECT DISTINCT *, true AS was_stored FROM store_nodes) USING (page_id, title)"""

GRAPH_STORE_EDGE_LOAD = f"""{WITH_SCORED_EDGES}
    SELECT id AS src, id_linked AS dst, 'revision_' || revision_year AS rel_type, similarity
    FROM scored"""

GRAPH_APPEND_YEAR = f"""{WITH_LINKS}
    SELECT id, title, count(*) FILTER (NOT is_newest) AS edges_before,
           count(*) FILTER (is_newest) AS edges_added, count(*) AS edges_total
    FROM edges JOIN calendar USING (revision_year) GROUP BY id, title"""
