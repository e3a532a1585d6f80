"""Club name aliases, pre-match form, renamed histories and previews on made-up rows."""

import datetime as dt

import pytest

from touchline.operators import features as feat
from touchline.operators import form, history, names


def test_aliases_pair_only_unambiguous_names(spark):
    ours = ["Dębowo", "KS Borowo", "Borowo", "Łęg", "Same", "Twin A", "A Twin"]
    matches = spark.createDataFrame([(1, "2024/25", n, ours[0]) for n in ours], "league long, season string, home_team string, away_team string")
    theirs = ["Debowo 1922", "Borowo KS", "Leg", "Same", "UNKNOWN", "UNKNOWN", "twin a", "1999", "Nobody"]
    values = spark.createDataFrame([(1, "2024/25", n) for n in theirs], "league long, season string, team string")
    got = {r.value_name: (r.team, r.identical) for r in names.team_name_aliases(matches, values).collect()}
    assert got == {"Debowo 1922": ("Dębowo", False), "Borowo KS": ("KS Borowo", False), "Leg": ("Łęg", False),
                   "Same": ("Same", True), "UNKNOWN": (None, None), "twin a": (None, None), "1999": (None, None),
                   "Nobody": (None, None)}


def test_form_counts_only_earlier_matches_of_the_season(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [("a", "A", "B", 1, 0, 1.0, 0.5), ("b", "B", "A", 2, 2, float("nan"), 1.0), ("c", "A", "B", 0, 3, 0.0, 2.0),
            ("d", "A", "B", 1, 0, 1.0, 1.0), ("e", "A", "A", 1, 0, 1.0, 1.0)]
    matches = spark.createDataFrame([(1, "2024/25", *r) for r in rows], "league long, season string, match_id string, home_team string, "
                                    "away_team string, home_score int, away_score int, xg_home double, xg_away double")
    dates = [(1, "a", day + dt.timedelta(9), 0), (2, "a", day, 1), (3, "b", day + dt.timedelta(1), 0),
             (4, "c", day + dt.timedelta(2), 0), (5, "d", None, 0)]
    calendar = spark.createDataFrame([(i, 1, "2024/25", m, k, day + dt.timedelta(n)) for i, m, k, n in dates],
                                     "entry_id long, league long, season string, match_id string, kickoff_at timestamp, listed_at timestamp")
    got = {r.match_id: r for r in form.prematch_form(matches, calendar).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert (got["a"].home_played, got["a"].home_points, got["a"].home_xg_diff_mean) == (0, 0, None)
    assert (got["b"].home_points, got["b"].away_points, got["b"].away_xg_diff_mean) == (0, 3, 0.5)
    assert (got["c"].home_played, got["c"].home_points, got["c"].home_form5, got["c"].home_xg_diff_mean) == (2, 4, 4, 0.5)
    assert got["d"].kickoff_at is None and got["d"].home_played is None


def test_renamed_history_finds_measures_and_percentages(spark):
    row = (1, 5, 1, "m", "A", "B", 2, 1, 1.5, 0.5, None, "45%", "80%", "x%", None, None, 3, 4, 0, 1, 1.0, 2.0, 25.0, 26.0)
    second = (2, 5, 2, "n", "B", "A", 0, 0, 0.0, 0.0, "55%", "nan", None, "", "50%", "50%", 0, 0, 0, 0, None, None, None, None)
    from touchline.sources.schemas import MERGED_EXPORT

    export = spark.createDataFrame([row, second], MERGED_EXPORT)
    got = history.import_history(export).orderBy("rid").collect()
    assert [(r.season, r.home_score, r.possession_home, r.possession_away) for r in got] == [
        ("2024/25", 2, None, 45.0), ("2024/25", 0, 55.0, None)]
    assert (got[0].pass_accuracy_home, got[0].pass_accuracy_away, got[1].duels_won_away) == (80.0, None, 50.0)
    with pytest.raises(KeyError, match="corners"):
        history.import_history(export.drop("corner_home"))


def test_first_rows_of_each_group(spark):
    df = spark.createDataFrame([(g, i) for g in (1, 2) for i in range(5)] + [(3, 9)], "g long, i long")
    got = sorted(tuple(r) for r in feat.first_rows(df, ["g"], ["i"], 2).collect())
    assert got == [(1, 0, 1), (1, 1, 2), (2, 0, 1), (2, 1, 2), (3, 9, 1)]
