"""Typed rows, quarantine lists and tables derived from extracted page rows.

Pages delivered twice yield identical extracted rows; those are de-duplicated on the
small extracted rows (``page_id``, ``pos``) rather than by shuffling whole pages.
"Latest" always means greatest ``fetched_at``, then greatest ``page_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import (
    INTEGER_RE, decimal_comma, decimal_or_null, int_or_null, link_match_id, money_millions,
    stats_match_id)
from touchline.operators.extract import (
    extract_market_values, extract_results, extract_standings_pages, extract_stat_pages, extract_value_pages,
    probe_pages)
from touchline.operators.matches import league_table, side_rows
from touchline.operators.standings import split_goals

META = ["page_id", "league", "season", "fetched_at"]
MATCH_KEY = ["league", "season", "match_id"]

# Wanted statistics labels as the site writes them, with the column stem each feeds.
WANTED_STATS = (
    ("Oczekiwane gole (xG)", "xg"),
    ("Posiadanie piłki", "possession"),
    ("Strzały łącznie", "total_shots"),
    ("Strzały na bramkę", "shots_on_target"),
    ("Wielkie szanse", "big_chances"),
    ("Rzuty rożne", "corners"),
    ("Żółte kartki", "yellow_cards"),
)
STAT_COLUMNS = [f"{stem}_{side}" for _, stem in WANTED_STATS for side in ("home", "away")]


def latest_order() -> Column:
    return F.struct(F.col("fetched_at"), F.col("page_id"))


def split_rejects(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass every check and those that fail one.

    ``checks`` are (reason, failed) pairs in priority order; a rejected row carries the
    first failing reason in ``reason``. The two outputs are complementary filters of the
    same plan, so nothing is dropped silently.
    """
    reason = None
    for name, failed in checks:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    tagged = df.withColumn("reason", reason)
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))


# ---- results lists ---------------------------------------------------------------

def typed_results(raw: DataFrame) -> DataFrame:
    """Complete match elements of extracted results rows, scores as integers.
    Row-local, so it runs unchanged on a stream of pages."""
    ok = (F.col("home_team").isNotNull() & F.col("away_team").isNotNull() & F.col("link").isNotNull()
          & F.col("home_score_text").rlike(INTEGER_RE) & F.col("away_score_text").rlike(INTEGER_RE))
    typed = raw.filter(ok).select(
        *META, "pos", "home_team", "away_team",
        int_or_null(F.col("home_score_text")).alias("home_score"),
        int_or_null(F.col("away_score_text")).alias("away_score"),
        "link", link_match_id(F.col("link")).alias("match_id"))
    return typed.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def results_page_matches(pages: DataFrame) -> DataFrame:
    """Every complete match element of stored results pages, each page once."""
    return typed_results(extract_results(pages)).dropDuplicates(["page_id", "pos"])


STATS_URL_PREFIX = "https://wyniki.example.test/mecz/pilka-nozna/"
STATS_URL_SUFFIX = "/#/szczegoly-meczu/statystyki-meczu/0"


def stats_url(match_id: Column, prefix: str = STATS_URL_PREFIX, suffix: str = STATS_URL_SUFFIX) -> Column:
    return F.concat(F.lit(prefix), match_id, F.lit(suffix))


def listed_matches(rpm: DataFrame) -> DataFrame:
    """One listing per (league, season, match_id): the row of the latest page; a match
    repeated inside that page keeps its lowest ``pos``."""
    order = F.struct(F.col("fetched_at"), F.col("page_id"), -F.col("pos"))
    row = F.struct("page_id", "fetched_at", "pos", "home_team", "away_team", "home_score", "away_score")
    return (rpm.filter(F.col("match_id").isNotNull())
            .groupBy(*MATCH_KEY).agg(F.max_by(row, order).alias("_r"))
            .select(*MATCH_KEY, "_r.*"))


def match_stats_urls(rpm: DataFrame, pages: DataFrame) -> DataFrame:
    """Statistics address of every listed match and how often it was fetched."""
    listed = rpm.filter(F.col("match_id").isNotNull()).select(*MATCH_KEY).distinct()
    fetched = (pages.filter(F.col("kind") == "stats")
               .groupBy("league", F.col("url").alias("stats_url"))
               .agg(F.count_distinct("page_id").alias("pages")))
    out = listed.withColumn("stats_url", stats_url(F.col("match_id")))
    out = out.join(fetched, ["league", "stats_url"], "left").withColumn(
        "pages", F.coalesce(F.col("pages"), F.lit(0)).cast("bigint"))
    return out.select(*MATCH_KEY, "stats_url", "pages", (F.col("pages") > 0).alias("fetched"))


def newest_results(rpm: DataFrame) -> DataFrame:
    """The matches of each league season's newest results page, each once (lowest ``pos``)."""
    newest = rpm.groupBy("league", "season").agg(F.max(latest_order()).alias("_o"))
    rows = rpm.join(newest.select(F.col("_o.page_id").alias("page_id")), "page_id", "left_semi")
    return (rows.groupBy("page_id", *MATCH_KEY)
            .agg(F.min_by(F.struct("home_team", "away_team", "home_score", "away_score", "fetched_at"),
                          F.col("pos")).alias("_m"))
            .select(*MATCH_KEY, "_m.*"))


def current_season_table(rpm: DataFrame) -> DataFrame:
    """League table of each league season from its newest results page with matches."""
    return table_of_results(newest_results(rpm))


def table_of_results(results: DataFrame) -> DataFrame:
    """League tables of ``newest_results`` rows."""
    as_of = results.groupBy("league", "season").agg(F.max("fetched_at").alias("as_of"))
    table = league_table(side_rows(results)).join(as_of, ["league", "season"])
    return table.select("league", "season", "team", "played", "wins", "draws", "losses",
                        "goals_for", "goals_against", "points", "rank", "as_of")


# ---- statistics pages ---------------------------------------------------------------

def stat_blocks(pages: DataFrame) -> DataFrame:
    """Every usable statistics block as label and value text."""
    raw = extract_stat_pages(pages).select(
        "page_id", "league", "season", stats_match_id(F.col("url")).alias("match_id"), "fetched_at",
        F.inline("blocks"))
    return raw.dropDuplicates(["page_id", "pos"])


def evaluated_once(columns: list[Column]) -> Column:
    """``columns`` as generated ones: Spark puts a plain column's expression in every place that reads
    it, and evaluates it anew in each."""
    return F.inline(F.array(F.struct(*columns)))


def page_pivot(stat_pages: DataFrame) -> DataFrame:
    """Page-local pivot of extracted statistics pages: for each wanted label, the home
    and away text of its last block on the page (blocks are in document order).

    Needs no grouping, so it runs unchanged on a stream of pages."""
    def labelled(label: str):
        return lambda b: b["label"] == F.lit(label)

    last = [F.try_element_at(F.filter("blocks", labelled(label)), F.lit(-1)).alias(stem) for label, stem in WANTED_STATS]
    found = stat_pages.filter(F.col("has_label")).select(
        "page_id", "league", "season", stats_match_id(F.col("url")).alias("match_id"), "fetched_at",
        evaluated_once(last))
    return found.select(*found.columns[:5], *[
        F.col(stem)[f"{side}_value"].alias(f"{stem}_{side}") for _, stem in WANTED_STATS for side in ("home", "away")])


def match_stat_pivot(pages: DataFrame) -> DataFrame:
    """The seven wanted statistics of every page with a label element, as home/away
    text; a repeated label keeps its last block."""
    return page_pivot(extract_stat_pages(pages)).dropDuplicates(["page_id"])


def typed_stats(pivot: DataFrame) -> DataFrame:
    """Pivot rows typed: absent label 0 ('0%' for possession), xG decimal with '.',
    counts integers; ``valid`` false (and all values NULL) if any is unreadable."""
    typed = {}
    for _, stem in WANTED_STATS:
        for side in ("home", "away"):
            c = f"{stem}_{side}"
            if stem == "possession":
                typed[c] = F.coalesce(F.col(c), F.lit("0%"))
            elif stem == "xg":
                typed[c] = decimal_or_null(F.coalesce(F.col(c), F.lit("0")))
            else:
                typed[c] = int_or_null(F.coalesce(F.col(c), F.lit("0")))
    keep = [c for c in pivot.columns if c not in typed]
    read = pivot.select(*keep, evaluated_once([expr.alias(c) for c, expr in typed.items()]))
    valid = F.lit(True)
    for c in typed:
        if not c.startswith("possession"):
            valid = valid & F.col(c).isNotNull()
    return read.select(*keep, valid.alias("valid"), *[F.when(valid, F.col(c)).alias(c) for c in typed])


def typed_stat_snapshots(pages: DataFrame) -> DataFrame:
    """Typed statistics of every statistics page fetch."""
    t = typed_stats(match_stat_pivot(pages))
    return t.select("page_id", "league", "season", "match_id", "fetched_at", "valid", *STAT_COLUMNS)


def latest_stats(pivot: DataFrame) -> DataFrame:
    """Typed statistics of the latest pivot page per match."""
    t = typed_stats(pivot)
    row = F.struct("page_id", "fetched_at", "valid", *STAT_COLUMNS)
    return (t.groupBy(*MATCH_KEY).agg(F.max_by(row, latest_order()).alias("_r"))
            .select(*MATCH_KEY, "_r.*"))


def match_page_rejects(pages: DataFrame, rpm: DataFrame | None = None,
                       pivot: DataFrame | None = None) -> DataFrame:
    """Listed matches that get no typed statistics, with the reason. ``rpm`` and
    ``pivot`` may pass already extracted results rows and statistics pivots."""
    rpm = results_page_matches(pages) if rpm is None else rpm
    pivot = match_stat_pivot(pages) if pivot is None else pivot
    listed = listed_matches(rpm).select(*MATCH_KEY)
    fetched = (pages.filter(F.col("kind") == "stats")
               .select("league", F.col("url").alias("_url")).distinct()
               .withColumn("_has_page", F.lit(True)))
    latest = latest_stats(pivot).select(*MATCH_KEY, F.col("page_id").alias("_pid"), "valid")
    j = (listed.withColumn("_url", stats_url(F.col("match_id")))
         .join(fetched, ["league", "_url"], "left")
         .join(latest, MATCH_KEY, "left"))
    reason = (F.when(F.col("_has_page").isNull(), "no_stats_page")
              .when(F.col("_pid").isNull(), "no_statistics")
              .when(~F.col("valid"), "bad_value"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*MATCH_KEY, "reason",
                    F.when(F.col("reason") == "bad_value", F.col("_pid")).cast("bigint").alias("page_id")))


def page_matches(pages: DataFrame, rpm: DataFrame | None = None,
                 pivot: DataFrame | None = None) -> DataFrame:
    """Listed matches joined with the valid typed statistics of their latest page."""
    rpm = results_page_matches(pages) if rpm is None else rpm
    pivot = match_stat_pivot(pages) if pivot is None else pivot
    listed = listed_matches(rpm)
    stats = latest_stats(pivot).filter(F.col("valid")).select(*MATCH_KEY, *STAT_COLUMNS)
    return listed.join(stats, MATCH_KEY).select(
        *MATCH_KEY, "home_team", "away_team", "home_score", "away_score", *STAT_COLUMNS)


# ---- league-table pages ---------------------------------------------------------------

def standings_page_rows(pages: DataFrame) -> DataFrame:
    """Raw rows of stored league-table pages."""
    raw = extract_standings_pages(pages).select(*META, F.inline("rows"))
    return raw.select(*META, "pos", "rank_text", "team_name", "cells").dropDuplicates(["page_id", "pos"])


STANDING_CELLS = ("matches_played", "wins", "draws", "losses", "goals", "goal_difference", "points")
STANDING_INTS = tuple(n for n in STANDING_CELLS if n != "goals")


def _typed_table_row(r: Column) -> Column:
    """Type one raw table row; ``bad`` marks a row that rejects its page."""
    cells = {name: F.get(r["cells"], i) for i, name in enumerate(STANDING_CELLS)}
    gf, ga = split_goals(cells["goals"])
    rank = int_or_null(F.regexp_replace(r["rank_text"], r"[.]$", ""))
    ints = {n: int_or_null(cells[n]) for n in STANDING_INTS}
    bad = (r["rank_text"].isNull() | r["team_name"].isNull() | (F.size(r["cells"]) < 7)
           | rank.isNull() | gf.isNull() | ga.isNull())
    for v in ints.values():
        bad = bad | v.isNull()
    return F.struct(r["pos"].alias("pos"), rank.alias("rank"), r["team_name"].alias("team_name"),
                    *[ints[n].alias(n) for n in STANDING_INTS],
                    gf.alias("goals_for"), ga.alias("goals_against"),
                    cells["goals"].alias("goals_raw"), bad.alias("bad"))


def standings_page_verdict(table_pages: DataFrame) -> DataFrame:
    """Page-local verdict of extracted league-table pages: NULL reason if accepted,
    else ``no_html``, ``no_table`` or ``bad_row`` with the first bad ``pos``; plus the
    typed rows. Needs no grouping, so it runs unchanged on a stream of pages."""
    typed = F.transform("rows", _typed_table_row)
    bad_pos = F.array_min(F.transform(F.filter(typed, lambda t: t["bad"]), lambda t: t["pos"]))
    reason = (F.when(~F.col("has_html"), "no_html")
              .when(F.size("rows") == 0, "no_table")
              .when(bad_pos.isNotNull(), "bad_row"))
    return table_pages.select(*META, reason.alias("reason"),
                              F.when(reason == "bad_row", bad_pos).cast("int").alias("bad_pos"),
                              typed.alias("typed"))


def accepted_rows(verdicts: DataFrame) -> DataFrame:
    """Typed rows of accepted pages, page_id and fetched_at kept."""
    rows = verdicts.filter(F.col("reason").isNull()).select(*META, F.inline("typed"))
    return rows.select("page_id", "fetched_at", "league", "season", "rank", "team_name",
                       "matches_played", "wins", "draws", "losses", "goals_for", "goals_against",
                       "goal_difference", "points", "goals_raw", "pos")


def standings_page_verdicts(pages: DataFrame) -> DataFrame:
    return standings_page_verdict(extract_standings_pages(pages)).dropDuplicates(["page_id"])


def standings_page_rejects(pages: DataFrame) -> DataFrame:
    """League-table pages rejected as a whole, each page once."""
    return standings_page_verdicts(pages).filter(F.col("reason").isNotNull()).select(
        "page_id", "league", "season", "fetched_at", "reason", "bad_pos")


def accepted_standings(pages: DataFrame) -> DataFrame:
    """Typed rows of every accepted standings page, each page once."""
    return accepted_rows(standings_page_verdicts(pages)).drop("pos")


# ---- squad-value pages ---------------------------------------------------------------

def market_value_page_rows(pages: DataFrame) -> DataFrame:
    """Raw club rows (seven cells or more) of stored squad-value pages."""
    raw = extract_market_values(pages).filter(F.col("n_cells") >= 7)
    return raw.select(*META, "pos", "team", "age_text", "avg_value_text", "total_value_text") \
        .dropDuplicates(["page_id", "pos"])


def _typed_values(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", decimal_comma(F.col("age_text")).alias("avg_age"),
        money_millions(F.col("avg_value_text")).alias("market_value_avg_mil_eur"),
        money_millions(F.col("total_value_text")).alias("market_value_total_mil_eur"))


def value_checks() -> list[tuple[str, Column]]:
    """Why a typed squad-value row is rejected, in priority order."""
    return [("age", F.col("avg_age").isNull()),
            ("avg_value", F.col("market_value_avg_mil_eur").isNull()),
            ("total_value", F.col("market_value_total_mil_eur").isNull())]


def parsed_market_values(pages: DataFrame) -> DataFrame:
    """Typed squad values of every stored value page; unreadable rows left out."""
    good, _ = split_rejects(_typed_values(market_value_page_rows(pages)), value_checks())
    return good.select("page_id", "pos", "league", "season", "fetched_at", "team", "avg_age",
                       "market_value_avg_mil_eur", "market_value_total_mil_eur")


def value_rejects(bad: DataFrame) -> DataFrame:
    """Rejected squad-value rows with the text that could not be read."""
    raw = (F.when(F.col("reason") == "age", F.col("age_text"))
           .when(F.col("reason") == "avg_value", F.col("avg_value_text"))
           .otherwise(F.col("total_value_text")))
    return bad.select("page_id", "pos", "league", "season", "team", "reason", raw.alias("raw_text"))


def market_value_rejects(pages: DataFrame) -> DataFrame:
    """Squad-value rows whose age or money text cannot be read, with the failing text."""
    return value_rejects(split_rejects(_typed_values(market_value_page_rows(pages)), value_checks())[1])


def newest_value_pages(pages: DataFrame) -> DataFrame:
    """The latest value page with a ``table.items`` of each league season, parsed once."""
    parsed = extract_value_pages(pages).filter("has_table")
    row = F.struct("page_id", "fetched_at", "rows")
    return (parsed.groupBy("league", "season").agg(F.max_by(row, latest_order()).alias("_r"))
            .select("league", "season", "_r.*"))


def typed_value_rows(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed and rejected rows of parsed value pages."""
    rows = parsed.select("league", "season", "page_id", "fetched_at", F.inline("rows")).filter(F.col("n_cells") >= 7)
    return split_rejects(_typed_values(rows), value_checks())


def latest_market_values(pages: DataFrame) -> DataFrame:
    """Typed rows of the latest value page with a ``table.items`` per league season."""
    return typed_value_rows(newest_value_pages(pages))[0].select(
        "league", "season", "page_id", "pos", "team", "avg_age",
        "market_value_avg_mil_eur", "market_value_total_mil_eur")


# ---- any page ------------------------------------------------------------------------

def unparseable_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot yield data for their kind, each page once, with the reason."""
    probed = probe_pages(pages).filter(F.col("reason").isNotNull())
    return probed.select("page_id", "league", "season", "kind", "url", "fetched_at", "reason") \
        .dropDuplicates(["page_id"])
