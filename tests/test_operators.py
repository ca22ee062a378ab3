"""Compare the skew-resistant operators with brute-force results on data with a hot key."""

import random
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from plantlake.operators import ordered
from plantlake.operators.intervals import merge_intervals, build_open_interval_timeline
from plantlake.operators.joins import join_lookups
from plantlake.operators.merges import delete_insert, filter_new_rows
from plantlake.operators.sets import latest_per_key
from tests.support.compare import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(params=[1, 2])
def dice(request):
    return random.Random(request.param)


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", "hot", None, f"cold {rng.randrange(20)}"])


def largest_task_share(df) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_matches_left_join(frame, dice):
    df = frame([{"id": n, "key": random_skewed_key(dice)} for n in range(300)])
    lookup_df = frame([{"key": random_skewed_key(dice), "value": n} for n in range(15)])
    assert_same_rows(
        join_lookups(df, "id", key=lookup_df), df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_lookup_distributes_hot_key_across_partitions(frame, hot_key):
    df = frame([{"id": n, "key": hot_key if n else "cold"} for n in range(600)])
    lookup_df = frame([{"key": "hot", "value": 1}])
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.99
    assert largest_task_share(join_lookups(df, "id", key=lookup_df)) < 0.5


def test_running_aggregates_span_partitions(frame, dice):
    rows = [
        {
            "key": random_skewed_key(dice),
            "id": n,
            "x": dice.choice([None, None, dice.randrange(-9, 99)]),
        }
        for n in dice.sample(range(300), 300)
    ]
    result = ordered.with_running_aggregates(
        ordered.sort_for_running_aggregates(frame(rows), "key", "id"),
        ["key"],
        n=ordered.count_before(),
        total=ordered.sum_before("x"),
        peak=ordered.max_before("x"),
        previous=ordered.last_before("x"),
        last_known=ordered.last_before("x", where=col("x").isNotNull()),
    )
    history = {}
    for row in sorted(rows, key=lambda row: row["id"]):
        preceding = history.setdefault(row["key"], [])
        non_null = [x for x in preceding if x is not None]
        row |= {
            "n": len(preceding),
            "total": sum(non_null),
            "peak": max(non_null, default=None),
        }
        row |= {"previous": [None, *preceding][-1], "last_known": [None, *non_null][-1]}
        preceding.append(row["x"])
    assert_same_rows(result.drop(ordered.POSITION), rows)


def test_running_aggregates_distribute_single_group_across_partitions(spark):
    ranked_df = ordered.with_running_aggregates(
        ordered.sort_for_running_aggregates(spark.range(600), "id"),
        [],
        n=ordered.count_before(),
    )
    correct_df = ranked_df.filter("n = id")
    assert correct_df.count() == 600
    assert largest_task_share(correct_df) < 0.5


def test_as_of_join_matches_latest_row_at_or_before_timestamp(frame, dice):
    def random_timestamp():
        return dice.choice([None, *range(12)])

    rows = [
        {"key": random_skewed_key(dice), "id": n, "t": random_timestamp()}
        for n in range(150)
    ]
    history = [
        {"key": random_skewed_key(dice), "since": random_timestamp(), "version": n}
        for n in range(80)
    ]
    result = ordered.as_of_join(
        frame(rows),
        frame(history),
        "key",
        at="t",
        row_id="id",
        since="since",
        tie_break="version",
    )
    for row in rows:
        candidates = [
            (entry["since"], entry["version"])
            for entry in history
            if None not in (row["key"], row["t"], entry["since"])
            and entry["key"] == row["key"]
            and entry["since"] <= row["t"]
        ]
        row["since"], row["version"] = max(candidates, default=(None, None))
    assert_same_rows(result, rows)


def random_intervals(rng, n, lengths):
    starts = [rng.randrange(400) for _ in range(n)]
    return [
        {
            "key": rng.choice("aaab"),
            "name": f"i{n}",
            "lo": lo,
            "hi": lo + rng.choice(lengths),
        }
        for n, lo in enumerate(starts)
    ]


def test_merged_intervals_match_contiguous_covered_ranges(frame, dice):
    intervals = random_intervals(dice, 150, [0, 0, 1, 1, 2, 2, 3, 4, 25])
    expected = []
    for key in "ab":
        # Sample at half steps to distinguish touching intervals from those one unit apart.
        key_intervals = [interval for interval in intervals if interval["key"] == key]
        covered = {
            point
            for i in key_intervals
            for point in range(2 * i["lo"], 2 * i["hi"] + 1)
        }
        for is_covered, run in groupby(range(1000), covered.__contains__):
            if is_covered and (points := list(run)):
                expected.append(
                    {"key": key, "lo": points[0] // 2, "hi": points[-1] // 2}
                )
    assert_same_rows(merge_intervals(frame(intervals), ["key"], "lo", "hi"), expected)


def test_timeline_tracks_latest_open_interval(frame, dice):
    intervals = random_intervals(dice, 200, [0, 1, 2, 5, 10, 40, 300])
    points = [{"key": key, "t": t} for key in "ab" for t in range(-1, 710)]
    timeline_df = build_open_interval_timeline(
        frame(intervals), "key", "lo", "hi", "name"
    )
    result = ordered.as_of_join(
        frame(points),
        timeline_df,
        "key",
        at="t",
        row_id="t",
        since="changed_at",
        tie_break="step",
    )
    for point in points:
        open_intervals = [
            (-i["lo"], i["name"])
            for i in intervals
            if i["key"] == point["key"] and i["lo"] <= point["t"] < i["hi"]
        ]
        point |= {
            "n_open": len(open_intervals),
            "newest": min(open_intervals, default=(0, None))[1],
        }
    assert_same_rows(result.select("key", "t", "n_open", "newest").fillna(0), points)


def test_latest_per_key_preserves_nulls_in_latest_row(frame):
    df = frame([{"k": 1, "t": t, "x": x} for t, x in [(None, 7), (2, None), (1, 9)]])
    latest_df = latest_per_key(df, ["k"], ["t"], n=count("*"))
    assert_same_rows(latest_df, [{"k": 1, "t": 2, "x": None, "n": 3}])


def test_delete_insert_preserves_duplicates_within_batch(frame):
    target_df = frame([{"k": k, "load": 1} for k in "aab"])
    batch_df = frame([{"k": k, "load": 2} for k in "acc"])
    merged_df = delete_insert(target_df, batch_df, ["k"])
    assert values(merged_df, "k", "load") == [("a", 2), ("b", 1), ("c", 2), ("c", 2)]


def test_filter_new_rows_finds_rows_below_and_above_max_stored_id(frame):
    source_df = frame([{"side": "a", "id": n, "payload": -n} for n in range(2, 8)])
    target_df = frame(
        [{"side": side, "id": n} for side, n in zip("aaba", (1, 3, 4, 5))]
    )
    assert values(filter_new_rows(source_df, target_df, "id"), "payload") == [
        -7,
        -6,
        -4,
        -2,
    ]
