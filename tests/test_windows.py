"""Window statistics against a look at every event in each of its windows. The serves are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from courtside.operators.stats import serve_stats


@pytest.mark.parametrize("window, slide", [(120, 30), (30, 30), (100, 30)])
def test_windows_equal_brute_force(spark, window, slide):
    pick = random.Random(window)
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [
        (start + dt.timedelta(seconds=pick.choice([0, 30, 29.999999, pick.uniform(0, 600)])), pick.choice(["A", "B", None]), "m",
         pick.choice([None, 180.5, 201.0]), pick.choice(["ace", "fault", None]), pick.choice(["true", "false", None]))
        for _ in range(500)
    ] + [(None, "A", "m", 1.0, "ace", "true"), (start + dt.timedelta(hours=1), "C", None, None, None, None)]
    expected = defaultdict(list)
    for row in rows:
        if row[0]:
            at = row[0].timestamp()
            first = int(at // slide) * slide
            for begin in range(first - window // slide * slide, first + 1, slide):
                if begin <= at < begin + window:
                    expected[begin, row[1], row[2]].append(row)
    events = spark.createDataFrame(rows, "timestamp timestamp, player string, match_id string, speed_kmh double, outcome string, is_first_serve string")
    found = serve_stats(events, f"{window} seconds", f"{slide} seconds").selectExpr("unix_seconds(window_start) AS begin", "unix_seconds(window_end) AS end", "*").collect()
    assert len(found) == len(expected)
    for row in found:
        serves = expected[row.begin, row.player, row.match_id]
        speeds = [s[3] for s in serves if s[3] is not None]
        assert row.end == row.begin + window
        assert row.avg_serve_speed == (pytest.approx(sum(speeds) / len(speeds)) if speeds else None)
        assert (row.ace_count, row.total_serves, row.first_serves) == (
            sum(s[4] == "ace" for s in serves), len(serves), sum(s[5] == "true" for s in serves))
