"""Match ratings, opponent-adjusted strengths and head-to-head tables on made-up seasons."""

import datetime as dt
import random

import numpy as np

from touchline.operators import level_teams, ratings

MATCHES = ("league long, season string, match_id string, home_team string, away_team string, home_score int, "
           "away_score int, xg_home double, xg_away double")
CALENDAR = "entry_id long, league long, season string, match_id string, kickoff_at timestamp, listed_at timestamp"


def season(spark, results, league=1, name="2024/25"):
    """Match rows of ``(home, away, home goals, away goals)`` results, numbered m0, m1, ..."""
    return spark.createDataFrame([(league, name, f"m{i}", *r, 0.0, 0.0) for i, r in enumerate(results)], MATCHES)


def test_ratings_equal_a_plain_loop(spark):
    draw = random.Random(3)
    start, matches, calendar = dt.datetime(2023, 8, 1), [], []
    for i in range(400):
        league, year = draw.choice([(1, 2023), (1, 2024), (2, 2023)])
        home, away = draw.sample("ABCDEF", 2)
        kickoff = None if i % 40 == 0 else start + dt.timedelta(days=365 * (year - 2023) + draw.randrange(60))
        matches.append((league, f"{year}/{year % 100 + 1}", f"m{i:03}", home, away, draw.randrange(4), draw.randrange(4), 0.0, 0.0))
        calendar.append((i, league, f"{year}/{year % 100 + 1}", f"m{i:03}", kickoff, start))
    want, now = {}, {}
    for m, c in sorted((z for z in zip(matches, calendar) if z[1][4]), key=lambda z: (z[0][0], z[1][4], z[0][2])):
        home, away = now.get((m[0], m[3]), 1500.0), now.get((m[0], m[4]), 1500.0)
        gained = 20 * ((1 if m[5] > m[6] else 0.5 if m[5] == m[6] else 0) - 1 / (1 + 10 ** ((away - home) / 400)))
        now[m[0], m[3]], now[m[0], m[4]] = home + gained, away - gained
        want[m[2]] = (c[4], home, away, home + gained, away - gained)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # ratings carry over from batch to batch
    try:
        got = ratings.match_ratings(spark.createDataFrame(matches, MATCHES), spark.createDataFrame(calendar, CALENDAR)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    assert {r.match_id: (r.kickoff_at, r.home_before, r.away_before, r.home_after, r.away_after) for r in got} == want


def test_strengths_worked_example(spark):
    got = {r.team: r for r in ratings.opponent_adjusted_strengths(
        season(spark, [("A", "B", 3, 0), ("B", "C", 1, 0), ("D", "D", 9, 0)])).collect()}
    assert set(got) == set("ABC")
    np.testing.assert_allclose([got[t].strength for t in "ABC"], [1 / 3, -2 / 3, 1 / 3], atol=1e-9)
    assert got["B"].matches == 2


def test_strengths_satisfy_their_definition(spark):
    # Two groups that never meet, one of them a long chain.
    chain = [(f"t{i:02}", f"t{i + 1:02}", i % 4, i % 3) for i in range(18)]
    results = chain + [("X", "Y", 2, 2), ("Y", "Z", 0, 4), ("X", "Y", 1, 0)]
    got = {r.team: r for r in ratings.opponent_adjusted_strengths(season(spark, results)).collect()}
    h = np.mean([a - b for _, _, a, b in results])
    for team, row in got.items():
        sides = [(b, x - y - h) for a, b, x, y in results if a == team] + [(a, y - x + h) for a, b, x, y in results if b == team]
        assert row.matches == len(sides)
        assert abs(row.margin - np.mean([m for _, m in sides])) < 1e-9
        assert abs(row.opposition - np.mean([got[o].strength for o, _ in sides])) < 1e-9
        assert abs(row.strength - row.margin - row.opposition) < 1e-9
    for group in ("XYZ", [t for t in got if t.startswith("t")]):
        assert abs(sum(got[t].strength for t in group)) < 1e-9


def order(spark, results):
    rows = level_teams.head_to_head_tables(season(spark, results)).orderBy("rank").collect()
    return "".join(r.team for r in rows), {r.team: r.level_teams for r in rows}


def test_three_way_tie_is_split_again_among_the_rest(spark):
    # A, B and C win six points each. Among them A wins twice; B and C each beat the other once, and C by
    # more. X and Y only hand out the missing points.
    results = [("A", "B", 1, 0), ("A", "C", 1, 0), ("B", "C", 1, 0), ("C", "B", 3, 0), ("B", "X", 9, 0), ("C", "X", 1, 0)]
    teams, level = order(spark, results)
    assert teams == "ACBX" and level == {"A": 3, "B": 3, "C": 3, "X": 1}


def test_teams_that_never_met_follow_the_whole_season(spark):
    assert order(spark, [("B", "X", 1, 0), ("A", "Y", 3, 0), ("C", "Z", 2, 1)])[0][:3] == "ACB"
    assert order(spark, [("B", "X", 1, 0), ("A", "Y", 1, 0)])[0] == "ABXY"


def test_a_circle_of_wins_is_split_by_goals(spark):
    # B and C share the best goal difference, so their own match decides between them.
    assert order(spark, [("A", "B", 1, 0), ("B", "C", 2, 0), ("C", "A", 3, 0)])[0] == "BCA"
    assert order(spark, [("A", "B", 3, 3), ("B", "C", 1, 1), ("C", "A", 2, 2)])[0] == "ABC"
