"""SQL equivalents of the column functions, defined as SQL UDFs that Catalyst inlines."""

from pyspark.sql import SparkSession

from linkstrata.functions.markup import LINK_PATTERN
from linkstrata.functions.similarity import DEFAULT_WEIGHTS
from linkstrata.functions.text import UNWANTED_CHARACTERS
from linkstrata.functions.times import ISO_INSTANT, MILLIS_PER_DAY

SQL_FUNCTION_DEFINITIONS = (
    f"""clean_text(text STRING) RETURNS STRING
        RETURN regexp_replace(lower(coalesce(text, '')), r'{UNWANTED_CHARACTERS}', '')""",
    f"""wiki_links(text STRING) RETURNS ARRAY<STRING>
        RETURN sort_array(array_distinct(flatten(transform(
            array_remove(transform(regexp_extract_all(coalesce(text, ''), r'{LINK_PATTERN}'),
                                   inside -> trim(TRAILING '|' FROM inside)), ''),
            inside -> split(inside, '[|]')))))""",
    f"""iso_to_millis(raw STRING) RETURNS BIGINT
        RETURN coalesce(unix_millis(
            CASE WHEN trim(raw) RLIKE r'{ISO_INSTANT}'
                 THEN try_cast(trim(raw) AS TIMESTAMP) END), 0)""",
    f"""millis_to_date(millis BIGINT) RETURNS DATE
        RETURN date_from_unix_date(CAST(floor(millis / {MILLIS_PER_DAY}) AS INT))""",
    """count_terms(tokens ARRAY<STRING>) RETURNS MAP<STRING, INT>
        RETURN transform(array(sort_array(tokens)), ordered -> transform(
            array(filter(
                transform(ordered, (token, i) -> if(token <=> get(ordered, i + 1), 0, i + 1)),
                run_end -> run_end > 0)),
            ends -> map_from_arrays(
                transform(ends, run_end -> element_at(ordered, run_end)),
                transform(ends, (run_end, i) -> run_end - coalesce(get(ends, i - 1), 0)))
            )[0])[0]""",
    """set_jaccard(a ARRAY<STRING>, b ARRAY<STRING>) RETURNS DOUBLE
        RETURN transform(
            array(struct(transform(a, s -> lower(s)) AS x, transform(b, s -> lower(s)) AS y)),
            p -> try_divide(size(array_intersect(p.x, p.y)), size(array_union(p.x, p.y))))[0]""",
    """counts_cosine(a MAP<STRING, INT>, b MAP<STRING, INT>) RETURNS DOUBLE
        RETURN try_divide(
            aggregate(map_values(map_zip_with(a, b, (term, x, y) -> double(x) * y)),
                      0D, (total, product) -> total + coalesce(product, 0D)),
            sqrt(aggregate(map_values(a), 0D, (total, x) -> total + double(x) * x)
                 * aggregate(map_values(b), 0D, (total, y) -> total + double(y) * y)))""",
    f"""blend_similarity(tokens DOUBLE, links DOUBLE, cosine DOUBLE) RETURNS DOUBLE
        RETURN {DEFAULT_WEIGHTS.tokens}D * tokens + {DEFAULT_WEIGHTS.cosine}D * cosine
             + {DEFAULT_WEIGHTS.links}D * links""",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register each entry of `SQL_FUNCTION_DEFINITIONS` as a temporary function in the session."""
    for definition in SQL_FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
