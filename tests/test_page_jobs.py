"""Page jobs over a small page table written for the test. Every club name, value, url
and page below is made up; the pages carry the odd cases the crawl produces."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.operators import crawl as cr
from touchline.operators import pages as pg
from touchline.sources.schemas import WEB_PAGES
from touchline.sources.tables import utc_instant

STATS_URL = "https://wyniki.example.test/mecz/pilka-nozna/{}/#/szczegoly-meczu/statystyki-meczu/0"


def match_el(home, away, hs, as_, mid=None, link=True):
    href = f'<a class="eventRowLink" href="https://wyniki.example.test/mecz/pilka-nozna/{mid}/#/szczegoly-meczu"></a>'
    return (f'<div class="event__match">{href if link else ""}'
            f'<div class="event__homeParticipant"><span data-testid="wcl-scores-simpleText-01">{home}</span></div>'
            f'<div class="event__awayParticipant"><span data-testid="wcl-scores-simpleText-01">{away}</span></div>'
            f'<span class="event__score--home">{hs}</span><span class="event__score--away">{as_}</span></div>')


def block(label, home, away):
    return (f'<div data-testid="wcl-statistics"><div class="wcl-homeValue_-iJBW">{home}</div>'
            f'<div class="wcl-category_7qsgP"> {label} </div><div class="wcl-awayValue_rQvxs">{away}</div></div>')


def table_row(rank, team, cells):
    spans = "".join(f'<span class="table__cell--value">{c}</span>' for c in cells)
    return (f'<div class="ui-table__row"><div class="tableCellRank">{rank}</div>'
            f'<a class="tableCellParticipant__name">{team}</a>{spans}</div>')


def value_row(team, age, avg, total, link=True):
    club = f'<a href="/x">{team}</a>' if link else team
    return (f"<tr><td>1</td><td>{club}</td><td>20</td><td>{age}</td><td>5</td>"
            f"<td>{avg}</td><td>{total}</td></tr>")


T0 = dt.datetime(2025, 9, 1, 12, 0)


def h(n):
    return T0 + dt.timedelta(hours=n)


RESULTS_OLD = "<html><body>" + match_el("A", "B", 1, 0, "M1") + match_el("C", "D", 2, 2, "M2") + "</body></html>"
RESULTS_NEW = ("<html><body>" + match_el("A", "B", 3, 0, "M1") + match_el("C", "D", 2, 2, "M2")
               + match_el("A", "B", 9, 9, "M1") + match_el("E", "F", "-", "-", "M3")
               + match_el("B", "C", 0, 1, "M4") + match_el("G", "H", 1, 1, link=False)
               + match_el("D", "A", 1, 2, "M5") + "</body></html>")

PAGES = [
    # page_id, league, kind, url, fetched_at, html
    (1, 7, "results", "https://wyniki.example.test/liga/x/wyniki/", h(0), RESULTS_OLD),
    (2, 7, "results", "https://wyniki.example.test/liga/x/wyniki/", h(5), RESULTS_NEW),
    (3, 7, "stats", STATS_URL.format("M1"), h(1),
     "<html>" + block("Oczekiwane gole (xG)", "1.5", "0.2") + block("Rzuty rożne", "3", "4")
     + block("Rzuty rożne", "5", "6") + block("Faule", "9", "9") + "</html>"),
    (4, 7, "stats", STATS_URL.format("M2"), h(2), "<html>" + block("Strzały łącznie", "3.0", "4") + "</html>"),
    (5, 7, "stats", STATS_URL.format("M4"), h(3), "<html><div class='cookie'>Zgoda</div></html>"),
    (6, 7, "stats", STATS_URL.format("M5"), h(4),
     '<html><div class="wcl-category_7qsgP">Statystyki</div><div data-testid="wcl-statistics"></div></html>'),
    (6, 7, "stats", STATS_URL.format("M5"), h(4),
     '<html><div class="wcl-category_7qsgP">Statystyki</div><div data-testid="wcl-statistics"></div></html>'),
    (7, 7, "stats", STATS_URL.format("M1"), h(0), "<html>" + block("Oczekiwane gole (xG)", "1,5", "0.2") + "</html>"),
    (8, 7, "standings", "https://wyniki.example.test/liga/x/tabela/", h(6),
     '<div class="ui-table__body">' + table_row("1.", "A", [2, 2, 0, 0, "4:0", "+4", 6])
     + table_row("2.", "B", [2, 0, 0, 2, "0:4", "-4", 0]) + "</div>"),
    (9, 7, "standings", "https://wyniki.example.test/liga/x/tabela/", h(7),
     '<div class="ui-table__body">' + table_row("1.", "A", [3, 3, 0, 0, "5:0", "5", 9])
     + table_row("2.", "B", [3, 0, 0, 3, "0-5", "-5", 0]) + "</div>"),
    (10, 7, "standings", "https://wyniki.example.test/liga/x/tabela/", h(8), ""),
    (11, 7, "values", "https://wartosci.example.test/x/", h(9),
     '<table class="items"><tbody>' + value_row("A", "26,4", "1,25 mld €", "35,50 mln €")
     + value_row("B", "-", "1 mln €", "2 mln €", link=False) + value_row("C", "25,0", "800 tys. €", "1.234,5 mln €")
     + "<tr><td>x</td></tr></tbody></table>"),
    (12, 7, "values", "https://wartosci.example.test/x/", h(10), None),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(pid, league, "2025/26", kind, url, ts, html) for pid, league, kind, url, ts, html in PAGES]
    return spark.createDataFrame(rows, WEB_PAGES).withColumn("fetched_at", utc_instant(F.col("fetched_at")))


def test_results_rows(pages):
    rows = sorted(pg.results_page_matches(pages).collect(), key=lambda r: (r.page_id, r.pos))
    assert [(r.page_id, r.pos, r.match_id) for r in rows] == [
        (1, 1, "M1"), (1, 2, "M2"), (2, 1, "M1"), (2, 2, "M2"), (2, 3, "M1"), (2, 5, "M4"), (2, 7, "M5")]


def test_listing_and_current_table(pages):
    listed = {r.match_id: r for r in pg.listed_matches(pg.results_page_matches(pages)).collect()}
    assert (listed["M1"].page_id, listed["M1"].home_score) == (2, 3)
    table = {r.team: r for r in pg.current_season_table(pg.results_page_matches(pages)).collect()}
    assert table["A"].points == 6 and table["A"].rank == 1 and table["A"].played == 2
    assert table["C"].points == 4 and table["C"].goals_for == 3
    assert table["B"].losses == 2 and table["B"].rank == 4
    assert {r.as_of for r in table.values()} == {h(5)}


def test_pivot_and_typing(pages):
    pivot = {r.page_id: r for r in pg.match_stat_pivot(pages).collect()}
    assert set(pivot) == {3, 4, 6, 7}
    assert (pivot[3].corners_home, pivot[3].corners_away, pivot[3].xg_home) == ("5", "6", "1.5")
    assert pivot[6].xg_home is None
    typed = {r.page_id: r for r in pg.typed_stat_snapshots(pages).collect()}
    assert typed[3].valid and typed[3].xg_home == 1.5 and typed[3].possession_home == "0%"
    assert typed[3].total_shots_home == 0
    assert not typed[4].valid and typed[4].total_shots_home is None
    assert typed[6].valid and typed[6].corners_away == 0
    assert not typed[7].valid


def test_match_rejects_and_ingest_rows(pages):
    rejects = {r.match_id: (r.reason, r.page_id) for r in pg.match_page_rejects(pages).collect()}
    assert rejects == {"M2": ("bad_value", 4), "M4": ("no_statistics", None)}
    rows = {r.match_id: r for r in pg.page_matches(pages).collect()}
    assert set(rows) == {"M1", "M5"}
    assert rows["M1"].home_score == 3 and rows["M1"].xg_home == 1.5


def test_match_stats_urls(pages):
    urls = {r.match_id: (r.pages, r.fetched) for r in
            pg.match_stats_urls(pg.results_page_matches(pages), pages).collect()}
    assert urls == {"M1": (2, True), "M2": (1, True), "M4": (1, True), "M5": (1, True)}


def test_standings_verdicts(pages):
    rejects = {r.page_id: (r.reason, r.bad_pos) for r in pg.standings_page_rejects(pages).collect()}
    assert rejects == {9: ("bad_row", 2), 10: ("no_html", None)}
    accepted = pg.accepted_standings(pages).collect()
    assert sorted((r.page_id, r.rank, r.goal_difference, r.goals_for, r.goals_against) for r in accepted) == [
        (8, 1, 4, 4, 0), (8, 2, -4, 0, 4)]


def test_market_values(pages):
    parsed = {r.pos: r for r in pg.parsed_market_values(pages).collect()}
    assert set(parsed) == {1}
    assert (parsed[1].market_value_avg_mil_eur, parsed[1].market_value_total_mil_eur, parsed[1].avg_age) == (
        1250.0, 35.5, 26.4)
    rejects = {r.pos: (r.team, r.reason, r.raw_text) for r in pg.market_value_rejects(pages).collect()}
    assert rejects == {2: ("UNKNOWN", "age", "-"), 3: ("C", "total_value", "1.234,5 mln €")}
    latest = pg.latest_market_values(pages).collect()
    assert [(r.page_id, r.pos) for r in latest] == [(11, 1)]


def test_unparseable_and_crawl(pages):
    bad = {r.page_id: r.reason for r in pg.unparseable_pages(pages).collect()}
    assert bad == {5: "no_markup", 10: "empty_html", 12: "null_html"}
    latest = {r.url: (r.page_id, r.fetches) for r in cr.latest_page_per_url(pages).collect()}
    assert latest["https://wyniki.example.test/liga/x/tabela/"] == (9, 3)
    assert latest["https://wartosci.example.test/x/"] == (11, 2)
    assert latest[STATS_URL.format("M1")] == (3, 2)
    approx = {r.league: (r.pages, r.approx_matches) for r in cr.fetched_matches_distinct_approx(pages).collect()}
    assert approx == {7: (6, 4)}


def test_matches_without_a_page_and_pages_without_a_table(spark):
    made_up = [
        (1, 7, "results", "https://wyniki.example.test/liga/x/wyniki/", h(0), RESULTS_OLD),
        (2, 7, "stats", STATS_URL.format("M1"), h(1), "<html>" + block("Rzuty rożne", "3", "4") + "</html>"),
        (3, 7, "standings", "https://wyniki.example.test/liga/x/tabela/", h(2), "<html><p>Tabela wkrótce</p></html>"),
    ]
    rows = [(page, league, "2025/26", kind, url, at, html) for page, league, kind, url, at, html in made_up]
    pages = spark.createDataFrame(rows, "page_id long, league long, season string, kind string, url string, "
                                        "fetched_at timestamp, html string")
    missing = [r for r in pg.match_page_rejects(pages).collect() if r.match_id == "M2"]
    assert [(r.reason, r.page_id) for r in missing] == [("no_stats_page", None)]
    assert [(r.page_id, r.reason, r.bad_pos) for r in pg.standings_page_rejects(pages).collect()] == [(3, "no_table", None)]
