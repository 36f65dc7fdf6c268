"""Tests for 2D range counting over squares, checked against a brute-force reference."""

import random

import pytest
from pyspark.sql.functions import col

from skyledger.operators.squares import count_in_squares

CORNERS_SCHEMA = "key string, x long, y long"


@pytest.mark.parametrize(
    ("side", "few_squares"), [(0, 0), (7, 0), (10, 32), (10, 1000)]
)
def test_counts_match_brute_force(cramped, side, few_squares):
    rng = random.Random(side)

    def make_random_point():
        return rng.choice("aaab"), rng.randint(-20, 20), rng.randint(-20, 20)

    corners = [make_random_point() for _ in range(250)]
    points = [(*make_random_point(), f"point {i}") for i in range(200)] * 2
    actual = count_in_squares(
        cramped.createDataFrame(corners, CORNERS_SCHEMA),
        cramped.createDataFrame(points, f"{CORNERS_SCHEMA}, name string"),
        ["key"],
        side,
        few_squares,
    ).collect()

    names_by_corner = {
        (key, x, y): [
            name
            for point_key, point_x, point_y, name in points
            if point_key == key
            and x <= point_x <= x + side
            and y <= point_y <= y + side
        ]
        for key, x, y in corners
    }
    expected = sorted(
        (*corner, len(names)) for corner, names in names_by_corner.items() if names
    )
    assert sorted(row[:4] for row in actual) == expected != []
    assert all(row.example in names_by_corner[row[:3]] for row in actual)


def test_counts_skewed_key_with_a_billion_matches(spark):
    count = 50_000
    diagonal = spark.range(count).selectExpr(
        "'a' AS key", "id AS x", "id AS y", "id AS name"
    )
    actual = count_in_squares(diagonal, diagonal, ["key"], count)
    assert actual.filter(col("points") == count - col("x")).count() == count
