"""Test that a giant component's internal links are excluded from the search for other components."""

from pyspark.sql.functions import explode, lit

from linkstrata.graph.components import strong_components
from tests.compare import assert_same_rows


def test_giant_component_is_contracted_for_all_years_at_once(spark, writes):
    years = [1983, 1984, 2047]
    pairs = [(a, b) for a in range(12) for b in range(12) if a != b] + [
        (12, 0),
        (1, 13),
    ]
    pages, links = (
        df.withColumn("revision_year", explode(lit(years)))
        for df in (spark.range(15), spark.createDataFrame(pairs, "src long, dst long"))
    )
    assignments = [(0, 12, "core")] * 12 + [
        (12, 1, "upstream"),
        (13, 1, "downstream"),
        (14, 1, "other"),
    ]
    expected = [
        (page, year, *assignment)
        for page, assignment in enumerate(assignments)
        for year in years
    ]
    assert_same_rows(strong_components(pages, links), expected)
    num_eras = 2
    num_directions = 2
    num_linked_pages = 14
    max_search_rows = max(write.rows for write in writes if "forward" in write.columns)
    assert max_search_rows == num_eras * num_directions * (
        len(pairs) + num_linked_pages
    )
