"""Tests for quantiles, outlier capping, evaluation metrics and bootstrap intervals."""

import math

import numpy as np
import pandas as pd
import pytest

from promolift.operators import metrics
from promolift.operators.bootstrap import bootstrap_lift_intervals
from promolift.operators.outliers import cap_outliers, cap_upper_tail
from promolift.operators.quantiles import exact_quantiles, group_medians
from promolift.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, pairwise_auc

VALUES = [-40.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 100.0, None, math.inf, -math.inf]
PROBABILITIES = (0, 0.0004, 0.25, 1 / 3, 0.5, 0.75, 0.98, 1)


@pytest.fixture(scope="module")
def values(spark):
    return create_small_dataframe(spark, enumerate(VALUES), "id int, x double")


def column(df, name):
    return [row[name] for row in df.orderBy("id").collect()]


def test_cap_outliers_clamps_infinities_and_preserves_nulls(values):
    assert column(cap_outliers(values, ["x"]), "x") == [
        -3.5,
        1,
        2,
        3,
        4,
        5,
        6,
        10.5,
        None,
        10.5,
        -3.5,
    ]


def test_cap_upper_tail_preserves_lower_tail(values):
    capped = column(cap_upper_tail(values, "x", "y"), "y")
    assert capped == pytest.approx(
        [-40, 1, 2, 3, 4, 5, 6, 86.84, None, 86.84, -math.inf]
    )


def test_capping_skips_column_without_finite_values(values):
    non_finite_df = values.where("id >= 8")
    assert (
        column(cap_outliers(non_finite_df, ["x"]), "x")
        == column(cap_upper_tail(non_finite_df, "x", "y"), "y")
        == VALUES[8:]
    )


@pytest.mark.parametrize("size", [1, 2, 4_999, 5_000, 40_001, 2_500_000])
def test_quantiles_are_exact_for_any_number_of_refinement_passes(spark, size):
    df = spark.range(size, numPartitions=7).selectExpr(
        "double(xxhash64(id)) / 1e15 AS spread",
        "double(greatest(id % 3 - 1, 0)) * id AS mostly_zero",
        "id % 4 AS steps",
    )
    quantiles = exact_quantiles(df, df.columns, PROBABILITIES, max_sorted=1)
    for name, data in zip(df.columns, df.toArrow().columns):
        assert quantiles[name].count == size
        assert list(quantiles[name].at.values()) == pytest.approx(
            np.quantile(data.to_numpy(), PROBABILITIES), rel=1e-11
        )


def test_group_medians_are_exact_for_skewed_groups(spark):
    df = spark.range(30_000).selectExpr(
        "greatest(id % 9, 5) AS g",
        "IF(id % 50 = 0, NULL, double(hash(id) % 9000)) AS x",
    )
    expected = df.toPandas().groupby("g").x.median()
    assert_rows_equal(
        group_medians(df, ["g"], "x"),
        [(int(g), float(median)) for g, median in expected.items()],
    )


def test_classification_metrics(spark):
    rows = zip(
        [True, True, True, False, False, False, True],
        [0.9, 0.6, 0.4, 0.6, 0.3, 0.1, None],
    )
    scored_df = create_small_dataframe(
        spark, rows, "label boolean, score double"
    ).selectExpr("*", "score > 0.5 AS guess")
    assert_rows_equal(
        metrics.confusion_counts(scored_df, "label", "guess"), [(2, 1, 1, 2)]
    )
    assert_rows_equal(
        metrics.accuracy(scored_df, "label", "guess"), [(6, 4, 2 / 3, 0.5)]
    )
    assert_rows_equal(metrics.roc_auc(scored_df, "label", "score"), [(3, 3, 5 / 6)])
    assert_rows_equal(
        metrics.roc_auc(scored_df.where("label"), "label", "score"), [(3, 0, None)]
    )


def test_auc_over_multiple_slices_matches_pairwise_auc(spark):
    scored_df = spark.range(12_000).selectExpr(
        "id % 3 = 0 AS label",
        "double(hash(id) % 9000 + IF(id % 3 = 0, 2000, 0)) AS score",
    )
    scored_pdf = scored_df.toPandas()
    expected = pairwise_auc(scored_pdf.label, scored_pdf.score)
    assert metrics.roc_auc(
        scored_df, "label", "score"
    ).first().roc_auc == pytest.approx(expected, rel=1e-12)


def test_regression_metrics(spark):
    rows = [
        ("m", 1.0, 1.5),
        ("m", 2.0, 2.0),
        ("m", 3.0, 2.5),
        ("m", 4.0, 5.0),
        ("m", math.inf, 1.0),
        ("m", 1.0, None),
    ]
    scored_df = create_small_dataframe(
        spark,
        rows + [("flat", 0.1, 1.1)] * 3,
        "model string, label double, guess double",
    )
    errors_df = metrics.regression_errors(scored_df, "label", "guess", ["model"])
    assert_rows_equal(errors_df, [("m", 4, 0.5, 0.7), ("flat", 3, 1.0, None)])


def test_bootstrap_intervals_match_clustered_standard_error_regardless_of_partitioning(
    spark,
):
    rng = np.random.default_rng(3)
    rows = [
        (f"p{person}", "big", person_mean + rng.normal(0, 0.1))
        for person, person_mean in enumerate(rng.gamma(3, 0.5, 400))
        for _ in range(1 + person % 4)
    ]
    rows += [("p1", "pair", 1.0), ("p2", "pair", 3.0)]
    rows += [("p1", "lone", 2.0), ("p1", "lone", 4.0), ("p2", "lone", math.inf)]
    impact_df = create_small_dataframe(
        spark, rows, "person string, offer string, lift double"
    )
    intervals = {
        row.offer: row for row in bootstrap_lift_intervals(impact_df).collect()
    }

    big_pdf = pd.DataFrame(rows, columns=impact_df.columns).query("offer == 'big'")
    std_error = math.sqrt(
        ((big_pdf.lift - big_pdf.lift.mean()).groupby(big_pdf.person).sum() ** 2).sum()
    ) / len(big_pdf)
    expected = (
        big_pdf.lift.mean() - 1.96 * std_error,
        big_pdf.lift.mean() + 1.96 * std_error,
    )
    assert (intervals["big"].ci_low, intervals["big"].ci_high) == pytest.approx(
        expected, abs=0.5 * std_error
    )
    assert intervals["pair"][1:] == (2, 2, 2.0, 1.0, 3.0)
    assert intervals["lone"][1:] == (2, 1, 3.0, None, None)
    assert_rows_equal(
        bootstrap_lift_intervals(impact_df.repartition(5)), intervals.values()
    )
