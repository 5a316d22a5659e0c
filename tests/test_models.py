"""Tests for model training and scoring on synthetic data where lift increases with reward and no other feature."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, udf, when

from promolift.models import classifiers, scoring
from promolift.models.learners import (
    BoostedClassifier,
    LogisticClassifier,
    with_probability,
)
from promolift.models.task import SUCCESS_TASK, NoTrainingRowsError, TrainingTask
from promolift.operators.training_table import (
    is_success,
    standardize,
    with_folds,
    with_holdout,
)
from promolift.plans.campaign import Campaign
from promolift.plans.catalogue_model import (
    score_with_catalogue_model,
    train_catalogue_model,
)
from promolift.queries.common import AS_OF_DATE
from promolift.schemas import CHANNELS, ALL_FEATURES, MEMBER_FEATURES
from promolift.sources.saved import ModelStore, TableStore
from promolift.sources.scratch import materialize
from promolift.sources.tables import create_small_dataframe
from promolift.streaming.runs import run_available_now, read_event_stream
from promolift.streaming.scoring import track_receipt_scores
from tests.support import (
    assert_rows_equal,
    make_transcript_df,
    get_query_plan,
    fail_after_next_write,
    table,
    without_broadcasts,
)

SMALL_LEARNER = BoostedClassifier(rounds=4)
OFFERS = [
    ("generous", "bogo", 4, 10, 2.0, ["web"]),
    ("its twin", "bogo", 4, 10, 2.0, ["web"]),
    ("middling", "discount", 8, 5, 7.0, None),
    ("stingy", None, 0, 0, 3.0, ["email"]),
    ("vague", "bogo", 4, None, 9.0, ["web"]),
]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({name: rng.uniform(0, 10, 2_000) for name in ALL_FEATURES})
    pdf = pdf.assign(
        person=[f"p{index // 2}" for index in pdf.index], run=pdf.index % 2, email=1.0
    )
    pdf["lift"] = 0.5 + 0.15 * pdf.reward + rng.normal(0, 0.15, len(pdf))
    labelled_df = spark.createDataFrame(pdf).withColumn("binary_lift", is_success())
    return materialize(
        labelled_df.withColumn("age", when(col("person") != "p0", col("age"))),
        "planted",
    )


@pytest.fixture(scope="module")
def rows(planted):
    return classifiers.split_rows(planted)


@pytest.fixture(scope="module")
def logistic(rows):
    return classifiers.train(rows, LogisticClassifier()).model


@pytest.fixture(scope="module")
def people(rows):
    return rows.where("run = 0").select("person", *MEMBER_FEATURES)


def test_label_uses_strict_threshold_and_is_false_for_null_lift(spark):
    lifts_df = create_small_dataframe(
        spark,
        [(1.25,), (1.25 + 1e-12,), (None,), (1.2501,), (math.inf,)],
        "lift double",
    )
    assert [row[0] for row in lifts_df.select(is_success()).collect()] == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_standardize_gives_unit_variance_and_zeros_constant_columns(planted):
    scaled_pdf = standardize(planted, ALL_FEATURES).toPandas()
    assert (scaled_pdf.email == 0).all() and scaled_pdf.age.isna().sum() == 2
    assert (scaled_pdf.age.mean(), scaled_pdf.age.var(ddof=0)) == pytest.approx(
        (0, 1), abs=1e-9
    )


def test_holdout_depends_on_seed_and_key_but_not_partitioning(planted):
    def get_holdout_keys(df, **kwargs):
        return set(
            with_holdout(df, 0.3, **kwargs)
            .where("is_test")
            .select("person", "run")
            .collect()
        )

    assert (
        get_holdout_keys(planted)
        == get_holdout_keys(planted.repartition(3))
        != get_holdout_keys(planted, seed=81)
    )
    holdout_by_person = get_holdout_keys(planted, key=["person"])
    assert len(holdout_by_person) == 2 * len(
        {person for person, _ in holdout_by_person}
    )


def test_folds_are_stratified_and_independent_of_partitioning(spark, planted):
    fold_rows = (
        with_folds(planted, col("binary_lift"))
        .select("person", "run", "binary_lift", "fold")
        .collect()
    )
    fold_sizes = pd.DataFrame(fold_rows).groupby([2, 3]).size().groupby(level=0)
    assert (fold_sizes.size() == 5).all() and (
        fold_sizes.max() - fold_sizes.min() <= 1
    ).all()
    assert_rows_equal(
        with_folds(planted.repartition(3), col("binary_lift")).select(
            *fold_rows[0].asDict()
        ),
        fold_rows,
    )


def test_fit_is_independent_of_partitioning_and_test_labels(rows):
    flipped_df = rows.withColumn(
        "binary_lift", col("binary_lift") != col("is_test")
    ).repartition(5)
    original_fit = classifiers.train(rows, SMALL_LEARNER)
    flipped_fit = classifiers.train(flipped_df, SMALL_LEARNER)
    assert_rows_equal(
        with_probability(original_fit.model, rows),
        with_probability(flipped_fit.model, rows),
    )
    assert original_fit.test_accuracy + flipped_fit.test_accuracy == pytest.approx(1)


@pytest.mark.parametrize("learner", [SMALL_LEARNER, LogisticClassifier()])
def test_train_handles_single_class_and_rejects_empty_training_set(rows, learner):
    assert classifiers.train(rows.where("NOT binary_lift"), learner).test_accuracy == 1
    with pytest.raises(NoTrainingRowsError):
        classifiers.train(rows.where("is_test"), learner)


def test_grid_search_rejects_params_that_prevent_tree_splits(spark, rows):
    search = classifiers.tune(
        rows,
        replace(SMALL_LEARNER, rounds=2),
        {"gamma": (1e6, 0.2), "min_child_weight": (3, 1_000)},
    )
    report_pdf = search.report(spark).toPandas()
    assert (search.best.gamma, search.best.min_child_weight) == (0.2, 3)
    assert list(report_pdf[~report_pdf.is_best].mean_auc) == [0.5] * 3
    assert list(report_pdf.test_accuracy.dropna()) == [search.classifier.test_accuracy]
    assert search.classifier.test_accuracy > 0.85


def test_training_supports_custom_features_and_label(spark, location):
    task = TrainingTask("is_large", ["size"], key=["id"])
    sizes_df = spark.range(500).selectExpr(
        "id", "nullif(id % 50, 0) AS size", "int(nullif(id % 50, 1) > 25) AS is_large"
    )
    split_df = classifiers.split_rows(sizes_df, task=task)
    classifiers.load_or_train(
        split_df, LogisticClassifier(), location, retrain=True, task=task
    )
    loaded = classifiers.load_or_train(
        split_df, LogisticClassifier(), location, task=task
    )
    assert (loaded.row_count, loaded.test_accuracy) == (480, 1)
    with pytest.raises(ValueError, match="both the label and a feature"):
        TrainingTask("size", ["size"])


def test_logistic_training_set_requires_no_shuffle(rows):
    plan = get_query_plan(LogisticClassifier().training_set(rows, SUCCESS_TASK)[0])
    assert "Scan parquet" in plan and "Exchange" not in plan


def test_recommendations_rank_by_reward_and_break_ties_by_smallest_id(
    spark, logistic, people
):
    recommendations_df = scoring.recommend_offers(
        logistic,
        people,
        scoring.prepare_offers_for_scoring(table(spark, "portfolio", OFFERS)),
    )
    expected = [(1, "generous", 999), (2, "its twin", 999), (3, "middling", 999)]
    assert_rows_equal(
        recommendations_df.groupBy("offer_rank", "offer").count(), expected
    )


def test_optimize_offer_terms_shuffles_members_but_not_member_offer_pairs(
    spark, logistic, people
):
    plan = get_query_plan(
        scoring.optimize_offer_terms(
            logistic, people, table(spark, "portfolio", OFFERS)
        )
    )
    assert (
        plan.count("hashpartitioning(person") == plan.count("REPARTITION_BY_NUM") == 1
        and "Join" not in plan
    )


def test_optimize_offer_terms_selects_variant_with_highest_log_odds(
    spark, logistic, people
):
    weights = dict(zip(ALL_FEATURES, logistic.stages[-1].coefficients))
    optimized_pdf = scoring.optimize_offer_terms(
        logistic, people, table(spark, "portfolio", OFFERS)
    ).toPandas()
    channel_sets = (
        channels
        for size in range(1, 5)
        for channels in itertools.combinations(CHANNELS, size)
    )
    max_channel_weight = max(
        sum(weights[name] for name in channels) for channels in channel_sets
    )
    log_odds_gain = (
        max(0, 7 * weights["duration"]) + max_channel_weight - weights["web"]
    )
    odds_ratio = (1 / optimized_pdf.base_probability - 1) / (
        1 / optimized_pdf.probability - 1
    )
    assert len(optimized_pdf) == 999 and list(np.log(odds_ratio)) == pytest.approx(
        [log_odds_gain] * 999, abs=1e-6
    )


@pytest.mark.parametrize("learner", [SMALL_LEARNER, LogisticClassifier()])
def test_catalogue_model_learns_saves_and_scores_custom_channel(
    spark, location, learner
):
    offers = [
        ("texted", "a.b `c`", 1, 1, 1.0, ["sms", "age"]),
        ("silent", "a.b `c`", 1, 1, 1.0, ["age"]),
    ]
    spend_by_offer = {"texted": 20, "silent": 2}
    histories = {
        f"{offer}{n}": f"t0:2 r24:{offer} v24:{offer} t30:{spend_by_offer[offer]}"
        for offer in spend_by_offer
        for n in range(40)
    }
    profiles_df = table(
        spark,
        "member_profiles",
        [(person, "F", 30, 1.0, 20240101) for person in histories],
    )
    campaign = Campaign(
        make_transcript_df(spark, **histories),
        table(spark, "portfolio", offers),
        profiles_df,
        AS_OF_DATE,
    )
    train_catalogue_model(campaign, learner, location)

    draft_rows = [
        ("new", None, 1, 1, 1.0, ["sms", "fax"]),
        ("loud", None, 1, 1, 1.0, ["SMS"]),
    ]
    drafts_df = table(spark, "draft_offers", draft_rows)
    scored_df = score_with_catalogue_model(
        location, campaign.scorable_members.limit(1), drafts_df.limit(0), drafts_df
    )
    expected = [("new", 11, 1, True), ("loud", 11, 0, False)]
    assert_rows_equal(
        scored_df.select("offer", "feature_count", "flags_set", "predicted"), expected
    )


def test_score_receipts_filters_members_before_shuffle(spark, logistic, people):
    receipts_df = create_small_dataframe(
        spark, [(1, "p1", "generous")], "event_id long, person string, offer string"
    )
    offers_df = scoring.prepare_offers_for_scoring(table(spark, "portfolio", OFFERS))
    with without_broadcasts(spark):
        plan = get_query_plan(
            scoring.score_receipts(logistic, receipts_df, people, offers_df)
        )
    (plan_after_scan,) = plan.split("InMemoryFileIndex")[1:]
    assert plan_after_scan.index("Join type: LeftSemi") < plan_after_scan.index(
        "hashpartitioning(_key"
    )


def test_streaming_scores_receipts_exactly_once_and_keeps_unmatched(
    spark, tmp_path, logistic, people
):
    input_path, model_path, output_path = (
        str(tmp_path / name) for name in ("inbox", "model", "output")
    )
    ModelStore(spark, model_path).save(logistic)
    make_transcript_df(
        spark,
        p1="r0:generous r0:generous r5:stingy r1:vague v1:generous",
        nobody="r0:generous",
    ).write.parquet(input_path)
    offers_df = scoring.prepare_offers_for_scoring(table(spark, "portfolio", OFFERS))
    with fail_after_next_write(), pytest.raises(Exception, match="power cut"):
        run_available_now(
            track_receipt_scores(
                read_event_stream(spark, input_path),
                model_path,
                people,
                offers_df,
                output_path,
            )
        )
    run_available_now(
        track_receipt_scores(
            read_event_stream(spark, input_path),
            model_path,
            people,
            offers_df,
            output_path,
        )
    )
    assert_rows_equal(
        TableStore(spark, output_path)
        .load()
        .selectExpr("event_id", "scored", "round(probability)"),
        [
            (1, True, 1.0),
            (2, True, 1.0),
            (3, True, 0.0),
            (4, False, None),
            (6, False, None),
        ],
    )


def test_micro_batch_scoring_reads_each_event_once_and_releases_cache(
    spark, tmp_path, logistic, people
):
    input_path, model_path, output_path = (
        str(tmp_path / name) for name in ("inbox", "model", "output")
    )
    ModelStore(spark, model_path).save(logistic)
    make_transcript_df(
        spark, p1="r0:generous r5:stingy", nobody="r0:generous"
    ).write.parquet(input_path)
    read_count = spark.sparkContext.accumulator(0)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs

    @udf("string")
    def count_reads(person):
        read_count.add(1)
        return person

    events_df = read_event_stream(spark, input_path).withColumn(
        "person", count_reads("person")
    )
    cached_before = set(get_cached_rdds())
    offers_df = scoring.prepare_offers_for_scoring(table(spark, "portfolio", OFFERS))
    run_available_now(
        track_receipt_scores(events_df, model_path, people, offers_df, output_path)
    )
    assert read_count.value == TableStore(spark, output_path).load().count() == 3
    assert set(get_cached_rdds()) <= cached_before
