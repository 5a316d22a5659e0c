"""Tests for profile cleaning, with KNN imputation checked against a brute-force search in exact arithmetic."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction
from unittest.mock import patch

import pytest

from promolift.operators import neighbours, profiles, skew
from tests.support import assert_rows_equal, table, without_broadcasts

AS_OF = date(2024, 1, 31)
MEMBERS = [
    ("p1", "M", 30, 40_000.0, 20240101),
    ("p2", "F", 40, 50_000.0, 20231202),
    ("p3", "M", 50, 60_000.0, 20231102),
    ("p4", "F", 60, 70_000.0, 20231003),
    ("p5", "M", 20, 80_000.0, 20230903),
    ("p6", "F", 70, 120_000.0, 20230205),
    ("p7", "O", 45, 110_000.0, 20230804),
    ("p8", None, 118, None, 20240116),
    ("impossible", "F", 30, 1.0, 20230229),
    ("short", "F", 30, 1.0, 2023111),
    ("undated", "F", 30, 1.0, None),
]


def clean_profile_rows(spark, rows):
    return {
        row.id: row[1:]
        for row in profiles.clean_profiles(
            table(spark, "member_profiles", rows), AS_OF
        ).collect()
    }


def test_imputation_handles_few_or_no_donors_and_rounds_half_to_even(spark):
    rows = [
        ("a", "F", 20, None, 20240131),
        ("b", "M", 31, math.nan, 20240131),
        ("c", "None", None, None, 20240301),
    ]
    assert clean_profile_rows(spark, rows)["c"] == (0.0, 25.5, None, -1.0)


def test_infinite_incomes_are_equal_and_equidistant_from_finite_incomes(spark):
    rows = [
        *MEMBERS[:6],
        ("rich", "F", 118, math.inf, 20240131),
        ("richer", "F", 90, math.inf, 20240131),
    ]
    assert clean_profile_rows(spark, rows)["rich"] == (
        0.0,
        (90 + 30 + 40 + 50 + 60) / 5,
        math.inf,
        0.0,
    )


@pytest.mark.parametrize("income", [math.inf, 1e200])
def test_distance_is_correct_for_extreme_incomes(spark, income):
    rows = [
        MEMBERS[0],
        ("rich", "F", 118, income, 20240131),
        ("twin", "F", 90, income, 20240131),
    ]
    donors_df = profiles.get_imputation_donors(
        profiles.valid_profile_features(table(spark, "member_profiles", rows), AS_OF)
    )
    assert_rows_equal(
        donors_df.select("donor_id", "distance"),
        [("twin", 0.0), ("p1", income * math.sqrt(4 / 3))],
    )


def test_supports_custom_gender_codes(spark):
    features_df = profiles.profile_features(
        table(spark, "member_profiles", MEMBERS[5:8]), AS_OF, {"F": 0, "M": 1, "O": 2}
    )
    assert [row.gender for row in features_df.orderBy("id").collect()] == [
        0.0,
        2.0,
        None,
    ]


def generate_members(count, sample_income, sample_tenure_days):
    rng = random.Random(count)

    def maybe_null(value):
        return value if rng.random() < 0.85 else None

    return [
        (
            f"{rng.getrandbits(40):x}",
            maybe_null(rng.choice("FM")),
            maybe_null(rng.randint(20, 30)),
            maybe_null(float(sample_income(rng))),
            int(f"{AS_OF - timedelta(sample_tenure_days(rng)):%Y%m%d}"),
        )
        for _ in range(count)
    ]


def brute_force_donors(members):
    points = {
        member_id: (
            gender and "FM".index(gender),
            age,
            income,
            Fraction(date.fromisoformat(str(signup_date)).toordinal(), 30),
        )
        for member_id, gender, age, income, signup_date in members
    }
    for member_id, point in points.items():
        if None not in point:
            continue
        candidates = []
        for donor_id, donor_point in points.items():
            squared_diffs = [
                (Fraction(a) - Fraction(b)) ** 2
                for a, b in zip(point, donor_point)
                if None not in (a, b)
            ]
            candidates.append((4 * sum(squared_diffs) / len(squared_diffs), donor_id))
        candidates.sort()
        for index, feature in enumerate(("gender", "age", "income")):
            eligible = [
                candidate
                for candidate in candidates
                if point[index] is None and points[candidate[1]][index] is not None
            ]
            for rank, (squared_distance, donor_id) in enumerate(eligible[:5], start=1):
                yield member_id, feature, rank, donor_id, math.sqrt(
                    squared_distance
                ), float(points[donor_id][index])


POPULATIONS = {
    "ties everywhere": (
        250,
        lambda rng: rng.randint(1, 6),
        lambda rng: 30 * rng.randint(-2, 3),
    ),
    "round thousands": (
        700,
        lambda rng: 1_000 * rng.randint(30, 40) + rng.choice([0] * 9 + [499]),
        lambda rng: rng.randint(0, 900),
    ),
    "wild incomes": (
        200,
        lambda rng: rng.choice([-1, 1]) * 10 ** rng.randint(0, 13) + 0.5,
        lambda rng: rng.randint(0, 40_000),
    ),
}


@pytest.mark.parametrize("population", POPULATIONS)
def test_neighbour_search_matches_brute_force(spark, monkeypatch, population):
    # Lower the thresholds so this small dataset exercises the slicing and salting used for millions of rows.
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 50)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    members = generate_members(*POPULATIONS[population])
    features_df = profiles.valid_profile_features(
        table(spark, "member_profiles", members), AS_OF
    )
    assert_rows_equal(
        profiles.get_imputation_donors(features_df), brute_force_donors(members)
    )


def test_identical_donors_are_pruned_before_replication_to_search_spaces(spark):
    identical_members = [
        (f"m{index:04}", "F", 30, 50_000.0, 20240101) for index in range(2_000)
    ]
    members_df = table(
        spark,
        "member_profiles",
        [*identical_members, ("gap", "F", None, 50_000.0, 20240101)],
    )
    with patch.object(
        skew, "with_slice", wraps=skew.with_slice
    ) as with_slice_spy, without_broadcasts(spark):
        donors_df = profiles.get_imputation_donors(
            profiles.valid_profile_features(members_df, AS_OF)
        )
        assert_rows_equal(
            donors_df.select("donor_rank", "donor_id"),
            [(rank + 1, f"m{rank:04}") for rank in range(5)],
        )
    space_counts = with_slice_spy.call_args.args[0].groupBy("space").count().collect()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The identical members occupy seven search spaces, and the member with a null age occupies three others.
    assert (
        len(space_counts) == 10
        and max(count for _, count in space_counts)
        <= neighbours.NUM_NEIGHBOURS * num_partitions
    )


def test_approximate_donors_are_distinct_eligible_and_within_distance_tolerance(spark):
    members = generate_members(*POPULATIONS["round thousands"])
    features_df = profiles.valid_profile_features(
        table(spark, "member_profiles", members), AS_OF
    )
    features_by_id = {row.id: row for row in features_df.collect()}
    exact_max_distances = {
        (row.id, row.feature): row.max_distance
        for row in profiles.summarize_imputed_cells(features_df).collect()
    }

    for cell in profiles.summarize_imputed_cells(features_df, slack=1.5).collect():
        assert (
            cell.donor_ids == sorted(set(cell.donor_ids)) and len(cell.donor_ids) == 5
        )
        mean = (
            sum(features_by_id[donor_id][cell.feature] for donor_id in cell.donor_ids)
            / 5
        )
        assert cell.filled_value == pytest.approx(
            round(mean) if cell.feature == "gender" else mean
        )
        assert (
            cell.max_distance
            <= 1.5 * exact_max_distances.pop((cell.id, cell.feature)) + 1e-9
        )
    assert not exact_max_distances
