"""Small tables of awkward rows. All content, the corrupted XML too, is made up for the tests."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
TEXTS = pa.list_(pa.string())
REVISION_STRUCT = pa.struct(
    {"id": LONG, "timestamp": TEXT, "text": pa.struct({"_value": TEXT})}
)
TABLE_SCHEMAS = {
    "dump_pages": {"record_id": LONG, "file_name": TEXT, "page_xml": TEXT},
    "page_revisions": {
        "revision_id": LONG,
        "id": LONG,
        "title": TEXT,
        "timestamp": TEXT,
        "text": TEXT,
        "published_at": pa.timestamp("us", "UTC"),
    },
    "history_updates": {
        "id": LONG,
        "title": TEXT,
        "revision": pa.list_(REVISION_STRUCT),
    },
    "page_snapshots": {
        "id": LONG,
        "title": TEXT,
        "revision_id": LONG,
        "token_clean": TEXTS,
        "connected_pages": TEXTS,
        "revision_date": pa.date32(),
        "revision_year": pa.int32(),
    },
    "link_snapshots": {
        "id": LONG,
        "title": TEXT,
        "connected_pages": TEXTS,
        "revision_year": pa.int32(),
    },
    "page_topics": {"id": LONG, "topic": TEXT},
    "store_nodes": {"page_id": LONG, "title": TEXT},
    "stop_words": {"word": TEXT},
    "documents": {"doc_id": LONG, "text": TEXT},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "The Forlì don't  a_b c\x0bd 😀 ",
    "[[a||b|]] [[|]] [[ X ]] [[rome]] [[Rome]] [[Rome]]",
    "[[File:x|[[In]]]] [[A#b]] [[A-b]] [[Forlì]] [[two\r\nlines]] [[open",
    "the the a",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2008-02-30T00:00:00Z",
    "2008-04-25T25:00:00Z",
    "2008-04-25T24:00:00Z",
    "2008-04-25T15:49:58+02:00",
    "2008-04-25T15:49:58Z\n",
    " 2008-04-25T15:49:58Z ",
    "1969-12-31T23:59:59Z",
    "2010-12-31T23:59:59Z",
    "2011-01-01T00:00:00Z",
    "2019-01-01T00:00:00Z",
]
EDGE_CASE_TITLES = [
    'A "quoted", <odd> & (bracketed)',
    "back\\slash\\",
    " padded ",
    "",
    "1984",
    "Évora",
    "null",
]


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def page_xml(page_id, title: str, *revisions: tuple) -> str:
    parts = [f"<page>\n<title>{escape(title)}</title><ns>0</ns><id>{page_id}</id>"]
    for revision_id, timestamp, text in revisions:
        text_xml = '<text deleted="deleted" />'
        if text is not None:
            text_xml = f'<text xml:space="preserve">{escape(text)}</text>'
        timestamp_xml = (
            "" if timestamp is None else f"<timestamp>{timestamp}</timestamp>"
        )
        metadata_xml = (
            "<contributor><id>77</id></contributor><minor /><comment>[[No]]</comment>"
        )
        parts.append(
            f"<revision><id>{revision_id}</id>{timestamp_xml}{metadata_xml}{text_xml}</revision>"
        )
    return "\n".join([*parts, "</page>"])


def snapshot_row(
    page_id: int, title: str, year: int, tokens=(), links=(), revision_id: int = 1
) -> tuple:
    distinct_links = list(dict.fromkeys(links))
    return (
        page_id,
        title,
        revision_id,
        list(tokens),
        distinct_links,
        date(2000, 1, 1),
        year,
    )


def select_link_fields(snapshots: list[tuple]) -> list[tuple]:
    return [
        (page_id, title, links, year)
        for page_id, title, _, _, links, _, year in snapshots
    ]


def _dump_pages() -> list[tuple]:
    timestamp = "2003-05-05T00:00:00Z"
    records = [
        page_xml(
            -1,
            "Rome",
            (10, "1999-12-31T23:59:59Z", "[[1984]] [[In]] a &amp; b"),
            (11, timestamp, "[[in]] [[In]]"),
        ),
        page_xml(
            " -2 ",
            "1984",
            *(
                (20 + i, f"200{i + 1}-01-01T00:00:00Z", text)
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ),
        ),
        page_xml(
            -3,
            "In",
            *(
                (30 + i, timestamp, f"[[Rome]] edit{i}")
                for i, timestamp in enumerate(EDGE_CASE_TIMESTAMPS)
            ),
        ),
        page_xml(
            -4,
            EDGE_CASE_TITLES[0],
            (50, timestamp, " [[Rome]]\n"),
            (50, timestamp, " [[Rome]]\n"),
        ),
        page_xml(-5, " ", (60, timestamp, "&")),
        page_xml(-6, "No revisions"),
        page_xml(-7, ""),
        page_xml("p8", "Bad id"),
        page_xml("9.0", "Fraction"),
        page_xml(2**63, "Too large"),
        page_xml(-10, "Bad revision", ("n/a", timestamp, "x")),
        "<page><title>Only a contributor</title><id>-11</id>"
        "<revision><contributor><id>1</id></contributor></revision></page>",
        "<page><title>Bare revision</title><id>-12</id><revision /></page>",
        "<page><title>Mixed<!-- note --> <![CDATA[<data>]]></title><id>-13</id></page>",
        '<?xml version="1.0"?>\n<!-- head -->'
        '<page lang="x"><id>-14</id><title>Declared</title></page>\n',
        "<page><id>-15</id></page>",
        "<page />",
        "<page></page>",
        "<page>just text</page>",
        "",
        "not XML",
        "<article><title>Other root</title><id>-16</id></article>",
        page_xml(-17, "Trailing junk") + "junk",
        page_xml(-23, "Junk before a comment") + "junk<!-- note -->",
        "\ufeff" + page_xml(-24, "Byte order mark") + "<!-- note -->",
        page_xml(-18, "Twice") + page_xml(-19, "Twice more"),
        page_xml(-20, "Cut off", (70, timestamp, "x"))[:-25],
        page_xml(-21, "Loose").replace(
            "<ns>0</ns>", "<restrictions>edit & move</restrictions>"
        ),
        page_xml(-22, "Entity").replace("<ns>0</ns>", "<ns>&nbsp;</ns>"),
    ]
    return [(-1 - i, f"export-{i % 3}.xml", xml) for i, xml in enumerate(records)]


def _page_revisions() -> list[tuple]:
    edits = [
        (1, "Texts", f"200{i + 1}-06-01T00:00:00Z", text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
        if i != 1
    ]
    edits += [
        (2, "Times" if i % 2 else "TIMES", timestamp, f"[[t{i}]]")
        for i, timestamp in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    rng = random.Random(1)
    edited_at = datetime(2014, 12, 31, 12)
    for _ in range(80):
        edited_at += timedelta(seconds=rng.choice([0, 60, 1799, 1800, 1801]))
        edits.append(
            (3, "Sandbox", f"{edited_at.isoformat()}Z", rng.choice(EDGE_CASE_TEXTS))
        )
    redirects = {f"R{i}": f"#REDIRECT [[r{i + 1}]]" for i in range(11)} | {
        "R11": "#redirect[[ Texts #top|label]] and more",
        "Loop A": "#Redirect [[loop b]]",
        "Loop B": "#redirect [[Loop A]]",
        "Into loop": "#redirect [[Loop A]]",
        "Self": "#redirect [[Self]]",
        "Broken": "#redirect [[Nowhere]]",
        "BROKEN": "a namesake",
        "Into broken": "#redirect [[Broken]]",
        "Indented": " #redirect [[Texts]]",
    }
    edits += [
        (10 + i, title, "2012-03-04T05:06:07Z", text)
        for i, (title, text) in enumerate(redirects.items())
    ]
    published_at = datetime(2014, 12, 31, 23, 30, tzinfo=UTC)
    rows = [
        (100 + i, *edit, published_at + timedelta(minutes=30 * i))
        for i, edit in enumerate(edits)
    ]
    return rows + rows[::4]


def _history_updates() -> list[tuple]:
    def make_revision(revision_id, timestamp, text):
        return {"id": revision_id, "timestamp": timestamp, "text": {"_value": text}}

    late_revision = make_revision(900, "2002-02-02T02:02:02Z", "opens a new year")
    return [
        (
            1,
            "Texts renamed",
            [
                make_revision(100, "junk", "now visible"),
                make_revision(103, None, None),
                None,
            ],
        ),
        (
            1,
            "texts RENAMED",
            [
                {"id": 102, "timestamp": None, "text": None},
                make_revision(None, None, "x"),
            ],
        ),
        (
            2,
            "Times",
            [
                late_revision,
                late_revision,
                make_revision(901, "2010-12-31T23:59:59Z", "a"),
                make_revision(901, None, "b"),
            ],
        ),
        (
            50,
            "New",
            [
                make_revision(902, "1998-01-01T00:00:00Z", "😀"),
                make_revision(105, "", "the the a"),
            ],
        ),
        (51, "Null list", None),
        (52, "NEW", []),
    ]


def _page_snapshots() -> list[tuple]:
    rng = random.Random(2)
    words = ["", "Word", *(f"w{i}" for i in range(25)), "word"]
    titles = [
        "Velmora",
        "VELMORA",
        *EDGE_CASE_TITLES,
        *(f"Page {i}" for i in range(25)),
    ]
    ids = [-(2**62), 2**62, *range(len(titles) - 2)]
    rows = [
        snapshot_row(1, "Alone", 1999, links=["alone", "Velmora"]),
        snapshot_row(2, "Bare", 1999),
    ]
    for page_id, title in zip(ids, titles):
        revision_id, tokens, links = 0, [], []
        for year in (2003, 2010, 2011, 2018):
            if rng.random() < 0.6:
                revision_id = year
                tokens = tokens[:6] + rng.choices(words, k=rng.randrange(6))
                links = links[:3] + rng.choices(
                    [*titles, "page 1", "Missing"], k=rng.randrange(5)
                )
            if rng.random() < 0.9:
                snapshot_title = title + " II" if rng.random() < 0.05 else title
                rows.append(
                    snapshot_row(
                        page_id, snapshot_title, year, tokens, links, revision_id
                    )
                )
    rows += [
        snapshot_row(
            100 + i, f"Index {i}", 2018, ["copy", "copy", "of"] * (i + 1), titles[i:]
        )
        for i in range(4)
    ]
    # The 2005 graph is a long cycle linked to a chain of two-page cycles that leads to the target page.
    rows += [
        snapshot_row(
            200 + i,
            f"Ring {i}",
            2005,
            [""],
            [f"Ring {(i + 1) % 14}"] + ["Pair 0"] * (i == 0),
        )
        for i in range(14)
    ]
    rows += [
        snapshot_row(300 + i, f"Pair {i}", 2005, [], [f"Pair {i ^ 1}", f"Pair {i + 1}"])
        for i in range(8)
    ]
    return rows + [
        snapshot_row(308, "Pair 8", 2005, links=["velmora"]),
        snapshot_row(0, "Velmora", 2005),
    ]


def tables() -> dict[str, list[tuple]]:
    return {
        "dump_pages": _dump_pages(),
        "page_revisions": _page_revisions(),
        "history_updates": _history_updates(),
        "page_snapshots": _page_snapshots(),
        "link_snapshots": select_link_fields(_page_snapshots()),
        "page_topics": [(i, ["a", "A", None][i % 3]) for i in range(20)]
        + [(999, "unused")],
        "store_nodes": [(0, EDGE_CASE_TITLES[0].lower())] * 2
        + [(1, "outdated"), (999, ""), (998, '"')],
        "stop_words": [("the",), ("a",), ("don't",)],
        "documents": list(enumerate(EDGE_CASE_TEXTS * 2, start=-100)),
    }
