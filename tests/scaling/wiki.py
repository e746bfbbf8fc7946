"""Synthetic wiki data whose pages change slightly each year."""

import random

from tests.odd_wiki import snapshot_row, write_tables

PAGES = 200
YEARS = range(2001, 2006)
LINKS_PER_PAGE = 5
EDGES = PAGES * len(YEARS) * LINKS_PER_PAGE


def write_edited_wiki(output_dir) -> str:
    rng, rows = random.Random(0), []

    def make_word() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 11)))

    for page in range(PAGES):
        words = [make_word() for _ in range(80)]
        offsets = rng.sample(range(1, PAGES), LINKS_PER_PAGE)
        links = [f"P{(page + offset) % PAGES}" for offset in offsets]
        for year in YEARS:
            words = [make_word(), make_word(), make_word(), *words]
            rows.append(snapshot_row(page, f"P{page}", year, words, links=links))
    return write_tables(output_dir, page_snapshots=rows)


def make_dirty_snapshots(spark):
    """Generate snapshots with renames, shared titles, nulls, and duplicate or conflicting rows."""
    rng = random.Random(1)
    titles = ["A", "a", "B", "C", "D", "E", None]
    rows = []
    for page in [*range(12), None, 0, 1]:
        for year in rng.sample([*YEARS, None], 4):
            words = rng.choices("xyX", k=rng.randint(0, 4))
            links = rng.choices(titles, k=rng.randint(0, 4))
            rows.append((page, rng.choice(titles), year, words, links))
    schema = (
        "id long, title string, revision_year int, "
        "token_clean array<string>, connected_pages array<string>"
    )
    return spark.createDataFrame(rows + rows[::5], schema)
