"""Extractors on small pages written for the test (all names, values and markup are
made up), covering the odd markup the sites produce."""

import pytest

from touchline.functions import html
from touchline.functions.html import parse
from touchline.operators import extract as ex

RESULTS_PAGE = """<html><head><script>var x = "<div class='event__match'>";</script></head><body>
<div class="event__match event__match--live" id="a">
  <a class="eventRowLink x" href="https://s.test/mecz/pilka-nozna/AbC12345/#/szczegoly-meczu"></a>
  <div class="event__homeParticipant"><span data-testid="wcl-scores-simpleText-01"><b>Klub&nbsp;A</b><br></span></div>
  <div class="event__awayParticipant"><span data-testid="wcl-scores-simpleText-01">Zespół &amp; B </span></div>
  <span class="event__score event__score--home"> 2 </span><span class="event__score--away">1</span>
</div>
<div class="event__match"><div class="event__homeParticipant"><span data-testid="wcl-scores-simpleText-01">C</span></div>
  <div class="event__awayParticipant"><span data-testid="wcl-scores-simpleText-01">D</span></div>
  <span class="event__score--home">-</span><span class="event__score--away">-</span>
  <a class="eventRowLink" href="x/y"></a></div>
<div class="event__match"><div class="event__homeParticipant"><span data-testid="wcl-scores-simpleText-01">E</span></div>
  <div class="event__awayParticipant"><span data-testid="wcl-scores-simpleText-01">F</span></div>
  <span class="event__score--home">0</span><span class="event__score--away">0</span></div>
</body></html>"""


def test_results_rows_keep_positions_and_raw_text():
    rows = ex.results_rows(parse(RESULTS_PAGE))
    assert [r["pos"] for r in rows] == [1, 2, 3]
    first = rows[0]
    assert first["home_team"] == "Klub\xa0A"
    assert first["away_team"] == "Zespół & B"
    assert (first["home_score_text"], first["away_score_text"]) == ("2", "1")
    assert first["link"].endswith("/AbC12345/#/szczegoly-meczu")
    assert rows[1]["home_score_text"] == "-"
    assert rows[2]["link"] is None


STATS_PAGE = """<html><body>
<div data-testid="wcl-statistics"><div class="wcl-homeValue_-iJBW v"><strong>1.20</strong></div>
  <div class="wcl-category_7qsgP"><strong>  Oczekiwane gole (xG)\xa0</strong></div>
  <div class="wcl-awayValue_rQvxs"><strong>0.40</strong></div></div>
<div data-testid="wcl-statistics"><div class="wcl-homeValue_-iJBW">3</div>
  <div class="wcl-category_7qsgP">Rzuty rożne</div><div class="wcl-awayValue_rQvxs">4</div></div>
<div data-testid="wcl-statistics"><div class="wcl-category_7qsgP">Faule</div>
  <div class="wcl-awayValue_rQvxs">9</div></div>
<div data-testid="wcl-statistics"><div class="wcl-homeValue_-iJBW">5</div>
  <div class="wcl-category_7qsgP">Rzuty rożne</div><div class="wcl-awayValue_rQvxs">6</div></div>
</body></html>"""


def test_stats_page_blocks_and_label_flag():
    page = ex.stats_page(parse(STATS_PAGE))
    assert page["has_label"]
    blocks = page["blocks"]
    assert [b["pos"] for b in blocks] == [1, 2, 4]
    assert blocks[0]["label"] == "Oczekiwane gole (xG)"
    assert (blocks[2]["home_value"], blocks[2]["away_value"]) == ("5", "6")


def test_stats_page_without_label_element():
    page = ex.stats_page(parse("<html><body><div class='consent'>Zgoda</div></body></html>"))
    assert page == {"has_label": False, "blocks": []}


STANDINGS_PAGE = """<div class="ui-table"><div class="ui-table__body">
<div class="ui-table__row x"><div class="tableCellRank">1.</div>
  <a class="tableCellParticipant__name" href="#">Klub A</a>
  <span class="table__cell table__cell--value">3</span><span class="table__cell--value">2</span>
  <span class="table__cell--value">1</span><span class="table__cell--value">0</span>
  <span class="table__cell--value">5:1</span><span class="table__cell--value">+4</span>
  <span class="table__cell--value">7</span></div>
<div class="ui-table__row"><div class="tableCellRank">2.</div>
  <span class="table__cell--value">3</span></div>
</div></div><div class="ui-table__body"><div class="ui-table__row"><div class="tableCellRank">9.</div></div></div>"""


def test_standings_page_reads_first_body_only():
    page = ex.standings_page(parse(STANDINGS_PAGE))
    assert page["has_body"]
    rows = page["rows"]
    assert len(rows) == 2
    assert rows[0]["cells"] == ["3", "2", "1", "0", "5:1", "+4", "7"]
    assert rows[1]["team_name"] is None and rows[1]["rank_text"] == "2."


VALUES_PAGE = """<table class="items"><thead><tr><th>#</th></tr></thead><tbody>
<tr><td>1</td><td><a href="/a">Klub A</a><a href="/b">inne</a></td><td>25</td><td>26,4</td><td>5</td>
    <td>1,25 mld €</td><td>35,50 mln €</td></tr>
<tr><td>2</td><td>Klub B<table><tbody><tr><td>nested</td></tr></tbody></table></td><td>1</td><td>-</td>
    <td>1</td><td>800 tys. €</td><td>1.234,5 mln €</td></tr>
<tr><td>3</td><td>short</td><td>1</td><td>1</td><td>1</td><td>1</td></tr>
<tr><td>4<td><a>Klub D</a><td>1<td>24,0<td>1<td>1,00 mln €<td>2,00 mln €
</tbody></table>"""


def test_values_rows_direct_children_only():
    rows = ex.values_rows(parse(VALUES_PAGE))
    assert [r["pos"] for r in rows] == [1, 2, 3, 4]
    assert [r["n_cells"] for r in rows] == [7, 7, 6, 7]
    assert rows[0]["team"] == "Klub A" and rows[0]["age_text"] == "26,4"
    assert rows[1]["team"] == "UNKNOWN" and rows[1]["total_value_text"] == "1.234,5 mln €"
    assert rows[2]["team"] is None
    assert rows[3]["team"] == "Klub D" and rows[3]["total_value_text"] == "2,00 mln €"


def test_markup_probe():
    assert ex.has_markup("results", parse(RESULTS_PAGE))
    assert not ex.has_markup("results", parse("<p>nic</p>"))
    assert ex.has_markup("stats", parse(STATS_PAGE))
    assert ex.has_markup("standings", parse(STANDINGS_PAGE))
    assert ex.has_markup("values", parse(VALUES_PAGE))
    assert not ex.has_markup("values", parse("<table class='other'></table>"))


def tree(node):
    """A node with its joined text and elements; the text of scripts and styles is never shown."""
    parts = [] if node.tag in html.HIDDEN_TAGS else [c if isinstance(c, str) else tree(c) for c in node.children]
    return node.tag, node.attrs, node.text(), [p for p in parts if not isinstance(p, str)]


PLAIN = [
    "<!DOCTYPE html><html><head><title>A &amp; B</title><script>if (a < b) go('<p>')</script></head><body>x</body></html>",
    "<table class=items><tr><td>1<td>2<table><tr><td>in</table><tr><td>3</table>after",
    "<p CLASS='a b' title=\"x &lt; y\" hidden>one<br>two<img src=\"i\"/>three</b></p><!-- a - b --><x-y z=1>&euro;</x-y>",
]
ODD = ["a < b <p>c</p>", "<P>upper</P>", "<p x='1'y='2'>t</p>", "<title>a<b>c</title>d", "<!-- a -- b --><i>t</i>", "<p", "<script>a</b></script>c"]


@pytest.mark.parametrize("page", PLAIN + ODD)
def test_both_parsers_give_the_same_tree(page):
    assert tree(parse(page)) == tree(html.parse_any(page))


def test_plain_markup_needs_no_slow_parser(monkeypatch):
    monkeypatch.setattr(html, "parse_any", None)
    assert [parse(page).tag for page in PLAIN] == ["#document"] * 3


# Markup with "<" or ">" inside a tag, comment or script, made up for the test.
LONG = [
    "before > it<p title='a > b < c' class=\"x\">one</p> two <i>three</i>",
    "<!-- <p>no</p> -->a<!----x-->b<p>c</p>",
    "<style>p > a {}</style>x<script type='a'>if (a < b && b > c) go('<p>')</script>y<b>z</b>",
    "<table><tr><td>1<td/>2<td>3</table><title>t</title><br/>end",
    "<!DOCTYPE html>\n<P>a</P><p>b < c</p>", "<p>a</p", "<p><a href='x>y</p>", "</#document>text", "", "only > text &amp; more",
]


@pytest.mark.parametrize("page", LONG)
def test_long_pieces_give_the_same_tree(page):
    assert tree(parse(page)) == tree(html.parse_any(page))


def test_tags_written_alike_are_read_once():
    pages = [parse(f"<p class='a b'>{n}</p><p class='a b'>x</p>") for n in range(2)]
    tags = {id(node.start) for page in pages for node in page.find_all(cls="a")}
    assert len(tags) == 1
    assert [page.find(cls="b").text() for page in pages] == ["0", "1"]


def test_only_so_many_tags_are_remembered(monkeypatch):
    known = html._KnownTags()
    monkeypatch.setattr(html, "_KNOWN_TAGS", known)
    monkeypatch.setattr(html._KnownTags, "MOST", 10)
    root = parse("".join(f"<a href='{n}'>{n}</a>" for n in range(100)) + f"<a href='{'x' * 1000}'></a>")
    assert [a.attrs["href"] for a in root.find_all("a")][:100] == [str(n) for n in range(100)]
    assert len(known) <= 10 and max(map(len, known)) < 1000
