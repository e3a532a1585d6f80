from pyspark.sql import functions as F

from touchline.operators import features as feat
from touchline.operators import history as hist


def test_percentages_sniffed_from_first_non_null(spark):
    rows = [(1, None, "40%", "x_1", "7"), (2, "55%", "45%", "x_2", "8"), (3, "nan", "50%", "x_3", "9")]
    df = spark.createDataFrame(rows, "rid long, possession_home string, possession_away string, "
                                     "label_home string, corners_home string")
    out = {r.rid: r for r in hist.normalize_percentages(df).collect()}
    assert out[2].possession_home == 55.0 and out[1].possession_away == 40.0
    assert out[1].possession_home is None and out[3].possession_home is None
    assert out[1].label_home == "x_1" and out[1].corners_home == "7"


def test_match_numbering_home_first_or_by_chronology(spark):
    # A made-up season: the team plays away, home, away, home in rid order.
    rows = [(1, 1, "2024/25", "X", "T", 1, 0, 4), (2, 1, "2024/25", "T", "X", 0, 0, 3),
            (3, 1, "2024/25", "Y", "T", 2, 2, 2), (4, 1, "2024/25", "T", "Y", 1, 3, 1)]
    base = spark.createDataFrame(rows, "rid long, league long, season string, home_team string, "
                                       "away_team string, home_score int, away_score int, kickoff int")
    for c in ("xg_home", "xg_away", "home_market_value_total_mil_eur", "away_market_value_total_mil_eur",
              "home_avg_age", "away_avg_age"):
        base = base.withColumn(c, F.lit(1.0))
    for c in ("possession_home", "possession_away"):
        base = base.withColumn(c, F.lit("50%"))
    for c in ("corners_home", "corners_away", "yellow_cards_home", "yellow_cards_away"):
        base = base.withColumn(c, F.lit(1))
    t = {r.rid: r.match_no for r in hist.team_matches(base).filter("team = 'T'").collect()}
    assert t == {1: 3, 2: 1, 3: 4, 4: 2}
    by_time = {r.rid: r.match_no for r in hist.team_matches(base, order=["kickoff"]).filter("team = 'T'").collect()}
    assert by_time == {4: 1, 3: 2, 2: 3, 1: 4}
    counts = {r.season: r.rows for r in feat.row_counts(hist.team_matches(base), ["season"]).collect()}
    assert counts == {"2024/25": 8}
    first = feat.first_rows(hist.team_matches(base), ["league"], ["team", "match_no"], 3).orderBy("position").collect()
    assert [(r.team, r.match_no) for r in first] == [("T", 1), ("T", 2), ("T", 3)]
