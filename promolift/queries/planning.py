"""Campaign planning queries: member lifetime value, response prediction and reward budget allocation."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from promolift.models import classifiers, regressors
from promolift.models.allocation import allocate_offers, with_expected_value
from promolift.models.learners import (
    BoostedClassifier,
    BoostedRegressor,
    Learner,
    LogisticClassifier,
    with_prediction,
    with_verdict,
)
from promolift.models.scoring import prepare_offers_for_scoring
from promolift.models.segments import segment_members
from promolift.models.uptake import (
    COMPLETION_TASK,
    POST_RECEIPT_SPEND_TASK,
    ResponseModel,
    build_spend_examples,
)
from promolift.operators import economics, incrementality
from promolift.operators.receipts import with_post_receipt_spend
from promolift.plans.campaign import Campaign
from promolift.queries.common import load_campaign
from promolift.queries.lift import baseline_spend
from promolift.schemas import BASELINE_COLUMN, RECEIPT_KEY
from promolift.session import run_concurrently
from promolift.sources.scratch import materialize, new_scratch_location
from promolift.sources.tables import read_table


def _estimate_responses(
    campaign: Campaign, data_dir: str, members: DataFrame
) -> DataFrame:
    offers = prepare_offers_for_scoring(
        campaign.portfolio, read_table(campaign.spark, data_dir, "draft_offers")
    )
    return ResponseModel.fit(campaign.model_table, campaign.receipt_table).estimate(
        members, offers
    )


def member_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each member's lifetime value from baseline spend, margin and expected remaining months."""
    return economics.lifetime_values(
        baseline_spend(spark, data_dir), read_table(spark, data_dir, "member_economics")
    )


def offer_incrementality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each offer's incremental spend against a control group of members sent no offer that day."""
    campaign = load_campaign(spark, data_dir)
    return incrementality.offer_incrementality(
        campaign.transcript, campaign.portfolio, campaign.profiles
    )


def following_spend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict spend after each offer receipt with boosted trees, using the member's segment and the offer's terms."""
    campaign = load_campaign(spark, data_dir)
    segments, receipts = run_concurrently(
        spark, lambda: segment_members(campaign.members), lambda: campaign.receipts
    )
    receipt_spend = with_post_receipt_spend(receipts, campaign.transcript)
    offers = prepare_offers_for_scoring(campaign.portfolio)
    rows = regressors.split_rows(
        build_spend_examples(receipt_spend, segments, offers),
        task=POST_RECEIPT_SPEND_TASK,
    )
    regressor = regressors.train(rows, BoostedRegressor(), POST_RECEIPT_SPEND_TASK)
    scored = with_prediction(regressor.model, rows, "predicted_spend")
    r2 = lit(regressor.test_r2).cast("double")
    return scored.select(
        *RECEIPT_KEY,
        "segment",
        "spend",
        "target",
        "is_test",
        "predicted_spend",
        r2.alias("test_r2")
    )


def train_completion_classifiers(
    spark: SparkSession, data_dir: str, rounds: int = BoostedClassifier.rounds
) -> DataFrame:
    """Train, evaluate, save and reload both offer completion classifiers, then score every receipt."""
    rows = classifiers.split_rows(
        load_campaign(spark, data_dir).receipt_table, task=COMPLETION_TASK
    )

    def train_and_score(name: str, learner: Learner) -> DataFrame:
        load_or_train = partial(
            classifiers.load_or_train,
            rows,
            learner,
            new_scratch_location(spark, "model"),
            task=COMPLETION_TASK,
        )
        load_or_train(retrain=True)
        loaded = load_or_train()
        accuracy = lit(loaded.test_accuracy).cast("double").alias("test_accuracy")
        return with_verdict(loaded.model, rows).select(
            lit(name).alias("model_name"),
            *RECEIPT_KEY,
            "completed",
            "is_test",
            "probability",
            "predicted",
            accuracy
        )

    learners = {
        "boosted": BoostedClassifier(rounds=rounds),
        "logistic": LogisticClassifier(),
    }
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(train_and_score, *item) for item in learners.items())
        ),
    )


def offer_response_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view probability, completion probability and lift per member and offer at three difficulty levels."""
    campaign = load_campaign(spark, data_dir)
    estimate_columns = (
        "probability",
        "view_chance",
        "completion_chance",
        "expected_lift",
        "extrapolated",
    )
    estimates = _estimate_responses(campaign, data_dir, campaign.scorable_members)
    return estimates.select(
        "person", "offer", "is_draft", "difficulty", *estimate_columns
    )


def profit_offer_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each member's offer and difficulty to maximize profit and lifetime value within the pledged budget.

    Members without economics data are excluded.
    """
    campaign = load_campaign(spark, data_dir)
    baselines = (
        campaign.runs.filter("run = 1").select("person", BASELINE_COLUMN).dropna()
    )
    lifetime_values = economics.lifetime_values(
        baselines, read_table(spark, data_dir, "member_economics")
    )
    members = materialize(
        campaign.scorable_members.join(lifetime_values, "person"), "valued-members"
    )
    budget = economics.total_pledged_budget(
        read_table(spark, data_dir, "reward_budgets")
    )
    expected_values = with_expected_value(
        _estimate_responses(campaign, data_dir, members)
    )
    return allocate_offers(members, expected_values, budget).withColumn(
        "budget", lit(budget)
    )
