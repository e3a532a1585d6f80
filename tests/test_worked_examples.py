"""Worked examples on rows built by the test (team names are made up)."""

from pyspark.sql import functions as F

from touchline.operators import features as feat
from touchline.operators import history as hist


def test_season_blocks_example(spark):
    ids = [7, 1, 2, 1, 1, 1, 1, 1, 2, 1]
    df = spark.createDataFrame([(i + 1, 5, v) for i, v in enumerate(ids)], "rid long, league long, id long")
    got = [r.season for r in hist.season_blocks(df).orderBy("rid").collect()]
    assert got == [None, "2024/25", "2024/25", "2023/24", "2022/23", "2021/22", None, None, None, None]


def _tm(spark, rows):
    return spark.createDataFrame(rows, "league long, season string, team string, match_no long, score int, "
                                       "score_against int, xg double, xg_against double, "
                                       "market_value_mil double, avg_age double, is_home int")


def test_squad_profile_last_three(spark):
    rows = [(1, "2024/25", "T", n, 0, 0, 0.0, 0.0, v, 25.0, 1) for n, v in ((1, 10.0), (2, 20.0), (3, 30.0), (4, None))]
    got = feat.squad_profile(_tm(spark, rows)).first()
    assert got.market_value_mil == 25.0 and got.n_rows == 3


def test_form_at_cutoff_six(spark):
    points = [3, 0, 1, 3, 3, 0, 1]
    score = {3: (1, 0), 1: (1, 1), 0: (0, 1)}
    rows = [(1, "2024/25", "T", n + 1, *score[p], 1.0, 0.5, 1.0, 25.0, 1) for n, p in enumerate(points)]
    form = {r.cutoff: r for r in feat.rolling_form(_tm(spark, rows), cutoffs=(5, 6)).collect()}
    assert (form[6].form5, form[6].form10) == (7, 10)
    assert form[5].form5 == form[5].form10 == 10
    assert form[6].xg_diff_mean == 0.5


def test_tiers_ratings_and_absent_seasons(spark):
    ranks = spark.createDataFrame(
        [(1, "2023/24", "A", r) for r in [1]] + [(1, "2023/24", "Z", 20)], "league long, season string, team string, rank int")
    rated = {r.team: r for r in hist.starting_ratings(ranks).collect()}
    assert rated["A"].elo_start == 2000 and rated["Z"].elo_start == 1525 and rated["A"].season == "2024/25"
    tiers = spark.createDataFrame([(r,) for r in (5, 6, 17, 18)], "rank int").select(hist.tier_of(F.col("rank")).alias("t"))
    assert [r.t for r in tiers.collect()] == [0, 1, 1, 2]
    # A team present in 2021/22 and 2023/24 only gets no rating in either season.
    pts = spark.createDataFrame(
        [(1, "2021/22", "G", 50), (1, "2021/22", "H", 40), (1, "2022/23", "H", 45),
         (1, "2023/24", "G", 60), (1, "2023/24", "H", 30)],
        "league long, season string, team string, points_total long")
    out = {(r.season, r.team): r.elo_start for r in hist.season_tier_ratings(pts).collect()}
    assert out[("2021/22", "G")] is None and out[("2023/24", "G")] is None
    assert out[("2022/23", "H")] == 2000 - 25 and out[("2023/24", "H")] == 2000


def test_level_teams_rank_by_name_not_goal_difference(spark):
    pts = spark.createDataFrame([(1, "2024/25", "B", 50), (1, "2024/25", "A", 50)],
                                "league long, season string, team string, points_total long")
    ranks = {r.team: r.rank for r in hist.season_ranks(pts).collect()}
    assert ranks == {"A": 1, "B": 2}


def test_home_profile_collapses_equal_points(spark):
    rows = [(1, "T", 50, 9, 1.0, 10, 4, 2, 5.0, 25.0, 3), (1, "T", 50, 11, 2.0, 12, 6, 2, 5.0, 26.0, -1)]
    df = spark.createDataFrame(rows, "league long, team_name_home string, points_home int, rank_home int, "
                                     "xg_home double, total_shots_home int, corners_home int, yellow_cards_home int, "
                                     "home_market_value_avg_mil_eur double, home_avg_age double, goal_difference_home int")
    got = feat.home_profiles(df).collect()
    assert len(got) == 1 and got[0].rank_home == 11 and got[0].xg_home == 1.5 and got[0].goal_difference_home == 3
