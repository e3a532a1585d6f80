"""Page extraction: stored HTML pages to raw text rows.

Each extractor is a ``mapInArrow`` over the pages of one kind: Python workers parse
one page at a time and emit raw strings with ``pos``, the element's position in its
page. Typing and validation happen afterwards in Spark expressions. Only the columns
an extractor needs are passed in, and pages of other kinds are filtered out before the
Python boundary.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.functions import html as html_tree
from touchline.functions.html import Node, first_text, parse
from touchline.sources.schemas import struct

# Ship the extractors and the HTML tree to Python workers by value, so executors need
# only the standard library, not an installed copy of this package.
cloudpickle.register_pickle_by_value(html_tree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_COLUMNS = ["page_id", "league", "season", "fetched_at", "url", "html"]
PAGE_SPEC = "page_id bigint, league bigint, season string, fetched_at timestamp, url string"

SCORE_TEXT = ("attr", ("data-testid", "wcl-scores-simpleText-01"))
STAT_BLOCK = ("data-testid", "wcl-statistics")
STAT_LABEL = "wcl-category_7qsgP"
STAT_HOME = "wcl-homeValue_-iJBW"
STAT_AWAY = "wcl-awayValue_rQvxs"

RESULTS_SCHEMA = struct(PAGE_SPEC + ", pos int, home_team string, away_team string, "
                        "home_score_text string, away_score_text string, link string")
BLOCK_TYPE = T.ArrayType(T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("label", T.StringType()),
    T.StructField("home_value", T.StringType()), T.StructField("away_value", T.StringType())]))
TABLE_ROW_TYPE = T.ArrayType(T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("rank_text", T.StringType()),
    T.StructField("team_name", T.StringType()), T.StructField("cells", T.ArrayType(T.StringType()))]))
STATS_SCHEMA = T.StructType(struct(PAGE_SPEC + ", has_label boolean").fields
                            + [T.StructField("blocks", BLOCK_TYPE)])
STANDINGS_SCHEMA = T.StructType(struct(PAGE_SPEC + ", has_html boolean, has_body boolean").fields
                                + [T.StructField("rows", TABLE_ROW_TYPE)])
VALUES_SCHEMA = struct(PAGE_SPEC + ", pos int, n_cells int, team string, age_text string, "
                       "avg_value_text string, total_value_text string")
VALUE_PAGES_SCHEMA = T.StructType(struct(PAGE_SPEC + ", has_html boolean, has_table boolean").fields
                                  + [T.StructField("rows", T.ArrayType(T.StructType(VALUES_SCHEMA.fields[5:])))])
PROBE_SCHEMA = struct(PAGE_SPEC + ", kind string, reason string")


def _participant(match: Node, cls: str) -> str | None:
    side = match.find(cls=cls)
    return None if side is None else first_text(side, attr=SCORE_TEXT[1])


def results_rows(root: Node) -> list[dict]:
    out = []
    for pos, m in enumerate(root.find_all(cls="event__match"), start=1):
        link = m.find(cls="eventRowLink")
        out.append({
            "pos": pos,
            "home_team": _participant(m, "event__homeParticipant"),
            "away_team": _participant(m, "event__awayParticipant"),
            "home_score_text": first_text(m, cls="event__score--home"),
            "away_score_text": first_text(m, cls="event__score--away"),
            "link": None if link is None else link.attrs.get("href"),
        })
    return out


def stats_page(root: Node) -> dict:
    """Whether the page has any label element, and its usable statistics blocks (a
    block lacking its label or either value is skipped but still counts in ``pos``)."""
    blocks = []
    for pos, block in enumerate(root.find_all(attr=STAT_BLOCK), start=1):
        label = first_text(block, cls=STAT_LABEL)
        home = first_text(block, cls=STAT_HOME)
        away = first_text(block, cls=STAT_AWAY)
        if label is not None and home is not None and away is not None:
            blocks.append({"pos": pos, "label": label, "home_value": home, "away_value": away})
    return {"has_label": root.find(cls=STAT_LABEL) is not None, "blocks": blocks}


def standings_page(root: Node) -> dict:
    """Rows of the first ``div.ui-table__body``: rank text, club name, value cells."""
    body = root.find(tag="div", cls="ui-table__body")
    if body is None:
        return {"has_body": False, "rows": []}
    rows = []
    for pos, row in enumerate(body.find_all(tag="div", cls="ui-table__row"), start=1):
        rows.append({
            "pos": pos,
            "rank_text": first_text(row, tag="div", cls="tableCellRank"),
            "team_name": first_text(row, tag="a", cls="tableCellParticipant__name"),
            "cells": [c.text() for c in row.find_all(tag="span", cls="table__cell--value")],
        })
    return {"has_body": True, "rows": rows}


def values_rows(root: Node) -> list[dict]:
    table = root.find(tag="table", cls="items")
    body = None if table is None else table.find(tag="tbody")
    if body is None:
        return []
    out = []
    for pos, tr in enumerate(body.child_elements("tr"), start=1):
        cells = tr.child_elements("td")
        row = {"pos": pos, "n_cells": len(cells), "team": None, "age_text": None,
               "avg_value_text": None, "total_value_text": None}
        if len(cells) >= 7:
            link = cells[1].find(tag="a")
            row.update(team="UNKNOWN" if link is None else link.text(),
                       age_text=cells[3].text(), avg_value_text=cells[5].text(),
                       total_value_text=cells[6].text())
        out.append(row)
    return out


def values_page(root: Node) -> dict:
    return {"has_table": root.find(tag="table", cls="items") is not None, "rows": values_rows(root)}


def has_markup(kind: str, root: Node) -> bool:
    """Whether a page carries the markup its kind needs."""
    if kind == "results":
        return root.find(cls="event__match") is not None
    if kind == "stats":
        return root.find(cls=STAT_LABEL) is not None
    if kind == "standings":
        return root.find(tag="div", cls="ui-table__body") is not None
    if kind == "values":
        return root.find(tag="table", cls="items") is not None
    return True


#: Output rows are handed on in batches of about so many, so that a worker holds few at a time.
ROWS_AT_ONCE = 2_000
#: Pages are taken out of Arrow so many at a time: one by one takes longer, all at once more memory.
PAGES_AT_ONCE = 20
META = PAGE_COLUMNS[:-1]


def _page_rows(rows_of):
    """The rows that ``rows_of`` finds in a page's tree; none for pages with NULL or empty html."""
    def rows(page: dict) -> list[dict]:
        if not page["html"]:
            return []
        root = parse(page["html"])
        found = rows_of(root)
        root.discard()
        return found

    return rows


def _per_page(page_of, empty: dict):
    """One output row per page; pages with NULL or empty html get ``empty``."""
    def rows(page: dict) -> list[dict]:
        found = _page_rows(lambda root: [page_of(root)])(page)
        return [{**(found[0] if found else empty), "has_html": bool(found)}]

    return rows


def in_small_batches(rows_of_page, arrow: pa.Schema):
    """Arrow batches of the rows that ``rows_of_page`` gives for each page of Arrow batches."""
    own = [name for name in arrow.names if name not in META]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = {name: [] for name in arrow.names}
        for batch in batches:
            for at in range(0, len(batch), PAGES_AT_ONCE):
                for page in batch.slice(at, PAGES_AT_ONCE).to_pylist():
                    rows = rows_of_page(page)
                    for name in META:
                        columns[name] += [page[name]] * len(rows)
                    for name in own:
                        columns[name] += [row[name] for row in rows]
                    if len(columns["page_id"]) >= ROWS_AT_ONCE:
                        yield pa.RecordBatch.from_pydict(columns, arrow)
                        columns = {name: [] for name in arrow.names}
        yield pa.RecordBatch.from_pydict(columns, arrow)

    return run


def _parsed(source: DataFrame, rows_of_page, schema: T.StructType) -> DataFrame:
    """The rows that ``rows_of_page`` gives for each page of ``source``, spread by page.

    Parsing costs more than moving a page, so pages are dealt out by ``page_id`` whatever
    the scan's splits or a stream's files are. The number of parts is given, as adaptive
    execution would join parts that are small in bytes but long to parse. The fetch time
    crosses to Python as microseconds, which no time zone can change.
    """
    parts = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if source.isStreaming:
        # Each batch of a stream pays for its tasks anew: no more of them than keep all cores busy.
        parts = min(parts, 4 * source.sparkSession.sparkContext.defaultParallelism)
    numbers = source.repartition(parts, "page_id").withColumn("fetched_at", F.unix_micros("fetched_at"))
    as_numbers = T.StructType([T.StructField(f.name, T.LongType()) if f.name == "fetched_at" else f
                               for f in schema.fields])
    run = in_small_batches(rows_of_page, to_arrow_schema(as_numbers))
    return numbers.mapInArrow(run, as_numbers).withColumn("fetched_at", F.timestamp_micros("fetched_at"))


def _source(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter(F.col("kind") == kind).select(*PAGE_COLUMNS)


def _extract(pages: DataFrame, kind: str, rows_of, schema) -> DataFrame:
    return _parsed(_source(pages, kind), _page_rows(rows_of), schema)


def extract_results(pages: DataFrame) -> DataFrame:
    """One row per ``.event__match`` element of results pages, raw text."""
    return _extract(pages, "results", results_rows, RESULTS_SCHEMA)


def extract_stats_with(pages: DataFrame, page_of, schema: T.StructType, empty: dict) -> DataFrame:
    """One row per statistics page with what ``page_of`` finds in its tree."""
    return _parsed(_source(pages, "stats"), _per_page(page_of, empty), schema)


def extract_stat_pages(pages: DataFrame) -> DataFrame:
    """One row per statistics page: ``has_label`` and its usable blocks."""
    return extract_stats_with(pages, stats_page, STATS_SCHEMA, {"has_label": False, "blocks": []})


def extract_standings_pages(pages: DataFrame) -> DataFrame:
    """One row per league-table page: ``has_html``, ``has_body`` and its raw rows."""
    return _parsed(_source(pages, "standings"), _per_page(
        standings_page, {"has_body": False, "rows": []}), STANDINGS_SCHEMA)


def extract_market_values(pages: DataFrame) -> DataFrame:
    """One row per direct ``tr`` of the first ``table.items`` body, raw text."""
    return _extract(pages, "values", values_rows, VALUES_SCHEMA)


def extract_value_pages(pages: DataFrame) -> DataFrame:
    """One row per squad-value page: ``has_html``, ``has_table`` and its raw rows."""
    return _parsed(_source(pages, "values"), _per_page(
        values_page, {"has_table": False, "rows": []}), VALUE_PAGES_SCHEMA)


def _probe(page: dict) -> list[dict]:
    if page["html"] is None:
        reason = "null_html"
    elif not page["html"].strip():
        reason = "empty_html"
    else:
        root = parse(page["html"])
        reason = None if has_markup(page["kind"], root) else "no_markup"
        root.discard()
    return [{"kind": page["kind"], "reason": reason}]


def probe_pages(pages: DataFrame) -> DataFrame:
    """Every page row with why it cannot yield data (NULL when it can)."""
    return _parsed(pages.select(*PAGE_COLUMNS, "kind"), _probe, PROBE_SCHEMA)
