"""Queries for model-based offer scoring and recommendation."""

from pyspark.sql import DataFrame, SparkSession

from promolift.models import scoring
from promolift.models.learners import BoostedClassifier, LogisticClassifier, Model
from promolift.operators.profiles import clean_non_member_profiles
from promolift.plans.campaign import Campaign
from promolift.plans.catalogue_model import (
    score_with_catalogue_model,
    train_catalogue_model,
)
from promolift.queries.common import AS_OF_DATE, load_campaign
from promolift.schemas import BASELINE_COLUMN
from promolift.session import run_concurrently
from promolift.sources.saved import ModelStore
from promolift.sources.scratch import new_scratch_location
from promolift.sources.tables import read_table

# Deeper trees capture member-offer interactions, so the best offer can vary by member.
TARGETING_LEARNER = BoostedClassifier(rounds=40, max_depth=3)


def _train_targeting_model(campaign: Campaign) -> Model:
    store = ModelStore(campaign.spark, new_scratch_location(campaign.spark, "model"))
    store.save(campaign.fit(TARGETING_LEARNER))
    return store.load()


def score_member_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of spend lift for every member and every existing or draft offer."""
    campaign = load_campaign(spark, data_dir)
    offers = scoring.prepare_offers_for_scoring(
        campaign.portfolio, read_table(spark, data_dir, "draft_offers")
    )
    scored = scoring.score_pairs(
        _train_targeting_model(campaign), campaign.scorable_members, offers
    )
    return scored.select("person", "offer", "is_draft", "probability", "predicted")


def score_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score draft offers for prospects outside the campaign, using their self-reported spend as the baseline."""
    campaign = load_campaign(spark, data_dir)
    model, prospects = run_concurrently(
        spark,
        lambda: campaign.fit(LogisticClassifier()),
        lambda: clean_non_member_profiles(
            read_table(spark, data_dir, "prospects"), campaign.profiles, AS_OF_DATE
        ),
    )
    prospect_features = scoring.prepare_people_for_scoring(
        prospects, "stated_daily_spend", campaign.fences
    )
    scored = scoring.score_pairs(
        model,
        prospect_features,
        scoring.prepare_offers_for_scoring(read_table(spark, data_dir, "draft_offers")),
    )
    return scored.select("person", "offer", BASELINE_COLUMN, "probability", "predicted")


def best_offers_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's top three catalogue offers by probability of spend lift."""
    campaign = load_campaign(spark, data_dir)
    offers = scoring.prepare_offers_for_scoring(campaign.portfolio)
    top_offers = scoring.recommend_offers(
        _train_targeting_model(campaign), campaign.scorable_members, offers
    )
    return top_offers.select("person", "offer_rank", "offer", "probability")


def tailor_offer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's best offer with its highest-scoring duration and channels."""
    campaign = load_campaign(spark, data_dir)
    return scoring.optimize_offer_terms(
        _train_targeting_model(campaign), campaign.scorable_members, campaign.portfolio
    )


def score_with_catalogue_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every member-offer pair with a saved model whose vocabulary covers all catalogue channels and types."""
    campaign = load_campaign(spark, data_dir)
    location = new_scratch_location(spark, "model")
    train_catalogue_model(campaign, LogisticClassifier(), location)
    draft_offers = read_table(spark, data_dir, "draft_offers")
    scored = score_with_catalogue_model(
        location, campaign.scorable_members, campaign.portfolio, draft_offers
    )
    return scored.select(
        "person",
        "offer",
        "is_draft",
        "feature_count",
        "flags_set",
        "probability",
        "predicted",
    )
