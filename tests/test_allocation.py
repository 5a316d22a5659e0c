"""Tests for offer response estimation and budget-constrained offer allocation."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from promolift.models.allocation import allocate_offers, with_expected_value
from promolift.models.uptake import ResponseModel
from promolift.operators.economics import total_pledged_budget
from promolift.operators.receipts import with_post_receipt_spend, receipt_windows
from promolift.schemas import (
    BASELINE_COLUMN,
    ALL_FEATURES,
    MEMBER_FEATURES,
    OFFER_FEATURES,
)
from tests.support import (
    assert_rows_equal,
    make_portfolio_df,
    make_transcript_df,
    get_query_plan,
    table,
    without_broadcasts,
)

BASE_FEATURE_VALUES = dict.fromkeys(ALL_FEATURES, 0.0) | {
    BASELINE_COLUMN: 10.0,
    "reward": 2.0,
    "duration": 5.0,
    "bogo": 1.0,
}
ECONOMICS = {
    "monthly_spend": 300.0,
    "margin": 0.5,
    "lasting_share": 0.1,
    "remaining_months": 10.0,
}


def lift_probability(difficulty):
    return 1 / (1 + np.exp(2 - difficulty / 5))


def completion_probability(difficulty):
    return 1 / (1 + np.exp(difficulty / 5 - 5))


@pytest.fixture(scope="module")
def response(spark):
    """Fit a model on data where difficulty (at most 30) raises lift probability and lowers completion probability."""
    rng = np.random.default_rng(3)
    history_pdf = pd.DataFrame(
        BASE_FEATURE_VALUES | {"difficulty": rng.integers(5, 31, 8_000)}
    )
    history_pdf = history_pdf.assign(
        binary_lift=rng.random(len(history_pdf))
        < lift_probability(history_pdf.difficulty),
        completed=rng.random(len(history_pdf))
        < completion_probability(history_pdf.difficulty),
        viewed=rng.random(len(history_pdf)) < 0.99,
    )
    history_df = spark.createDataFrame(
        history_pdf.assign(lift=np.where(history_pdf.binary_lift, 3.0, 0.5))
    )
    return ResponseModel.fit(history_df, history_df)


def test_selects_best_observed_difficulty_and_excludes_extrapolated_offers(
    spark, response
):
    members_df = spark.createDataFrame(
        pd.DataFrame([BASE_FEATURE_VALUES])[list(MEMBER_FEATURES)].assign(
            person="p", **ECONOMICS
        )
    )
    overrides_by_offer = {
        "usual": {},
        "endless": {"duration": 50.0},
        "of a new type": {"bogo": 0.0},
    }
    offers = pd.DataFrame(
        [
            BASE_FEATURE_VALUES | {"difficulty": 10.0, "offer": name} | overrides
            for name, overrides in overrides_by_offer.items()
        ]
    )
    offers = spark.createDataFrame(
        offers[["offer", *OFFER_FEATURES]].assign(is_draft=False)
    )
    estimates_df = response.estimate(members_df, offers, factors=(0.5, 1, 2, 3, 6))
    options_df = with_expected_value(estimates_df)

    expected = {
        difficulty: 0.99 * 2 * 0.5 * 50 * (2.5 * lift_probability(difficulty) - 0.5)
        - 2 * completion_probability(difficulty)
        for difficulty in (5, 10, 20, 30)
    }
    assert dict(options_df.select("difficulty", "value").collect()) == pytest.approx(
        expected, abs=3
    )
    assert (options_df.count(), estimates_df.where("extrapolated").count()) == (4, 11)
    with without_broadcasts(spark):
        allocation_df = allocate_offers(members_df, options_df)
        assert_rows_equal(
            allocation_df.select("person", "offer", "difficulty"), [("p", "usual", 30)]
        )
        assert get_query_plan(allocation_df).count("hashpartitioning(person") == 2


def test_scoring_expressions_are_not_reevaluated_in_filters(spark, response):
    members_df = spark.createDataFrame(
        pd.DataFrame([BASE_FEATURE_VALUES])[list(MEMBER_FEATURES)].assign(
            person="p", **ECONOMICS
        )
    )
    offers_df = spark.createDataFrame(
        pd.DataFrame([BASE_FEATURE_VALUES])[list(OFFER_FEATURES)].assign(
            offer="usual", is_draft=False
        )
    )
    plan = get_query_plan(
        allocate_offers(
            members_df, with_expected_value(response.estimate(members_df, offers_df))
        )
    )
    scoring_lines = [line for line in plan.splitlines() if "EXP(" in line]
    assert scoring_lines and not any(
        line.startswith("Condition") for line in scoring_lines
    )


def options(spark, rows):
    """Build member and option DataFrames from (person, reward, gain) rows, with view and completion probabilities of 1."""
    options_pdf = pd.DataFrame(
        rows, columns=["person", "reward", "monthly_spend"]
    ).assign(duration=30.0)
    unit_factors = dict.fromkeys(
        ("view_chance", "completion_chance", "margin", "remaining_months"), 1.0
    )
    defaults = {
        "expected_lift": 2.0,
        "lasting_share": 0.0,
        "is_draft": False,
        "extrapolated": False,
        "difficulty": 1,
    }
    estimates_df = spark.createDataFrame(
        options_pdf.assign(
            offer=options_pdf.index.astype(str), **unit_factors, **defaults
        )
    )
    return estimates_df.select("person").distinct(), with_expected_value(estimates_df)


@pytest.mark.parametrize(
    ("budget", "offers"),
    [
        (0, [None, "3", None]),
        (1, ["0", "3", None]),
        (6, ["0", "4", None]),
        (None, ["2", "4", None]),
    ],
)
def test_tight_budget_allocates_cheaper_offers_instead_of_fewer(spark, budget, offers):
    rows = [
        ("p", 1, 6.0),
        ("p", 4, 9.5),
        ("p", 10, 19.0),
        ("q", 0, 1.0),
        ("q", 2, 7.0),
        ("q", 3, 7.0),
        ("r", 5, 4.0),
    ]
    assert_rows_equal(
        allocate_offers(*options(spark, rows), budget).select("person", "offer"),
        zip("pqr", offers),
    )


def test_allocation_matches_brute_force_optimum_for_amount_spent(spark):
    rng = random.Random(2)
    choices_by_person = {
        person: [(rng.uniform(1, 9), rng.uniform(3, 30)) for _ in range(6)]
        for person in "pqrst"
    }
    rows = [
        (person, *choice)
        for person, choices in choices_by_person.items()
        for choice in choices
    ]
    allocation_pdf = allocate_offers(*options(spark, rows), budget=16).toPandas()
    total_cost = allocation_pdf.reward_cost.sum()
    totals = (
        np.sum(combination, axis=0)
        for combination in itertools.product(
            *([(0, 0), *choices] for choices in choices_by_person.values())
        )
    )
    max_profit = max(gain - cost for cost, gain in totals if cost < total_cost + 1e-9)
    assert 8 < total_cost <= 16 and allocation_pdf.profit.sum() == pytest.approx(
        max_profit
    )


def test_negative_reward_frees_budget_for_other_members(spark):
    allocation_df = allocate_offers(
        *options(spark, [("p", -2, 1.0), ("p", 1, 4.5), ("q", 2, 9.0)]), budget=0
    )
    assert_rows_equal(
        allocation_df.select("person", "offer", "reward_cost"),
        [("p", "0", -2.0), ("q", "2", 2.0)],
    )


def test_total_pledged_budget_sums_only_positive_finite_amounts(spark):
    amounts = [5.0, 2.5, 0.0, -3.0, None, float("nan"), float("inf")]
    assert (
        total_pledged_budget(table(spark, "reward_budgets", enumerate(amounts))) == 7.5
    )
    assert total_pledged_budget(table(spark, "reward_budgets", [])) == 0


def test_post_receipt_spend_uses_inclusive_bounds_and_counts_purchases_in_every_overlapping_window(
    spark,
):
    transcript_df = make_transcript_df(
        spark,
        p="t9:1 r10:a t10:2 r20:a t34:4 t35:8 t36:x r10:instant r10:negative",
        q="r10:a",
    )
    receipts_df = receipt_windows(
        transcript_df, make_portfolio_df(spark, a=1.0, instant=0.0, negative=-1.0)
    )
    expected = [
        ("p", "a", 10, 6.0),
        ("p", "a", 20, 12.0),
        ("p", "instant", 10, 2.0),
        ("p", "negative", 10, 0.0),
    ]
    assert_rows_equal(
        with_post_receipt_spend(receipts_df, transcript_df),
        [*expected, ("q", "a", 10, 0.0)],
    )
