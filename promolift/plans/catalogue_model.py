"""Lift models that encode every channel and offer type in a catalogue and are saved with that vocabulary."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_remove, lit, size

from promolift.models.learners import Learner, drop_incomplete_rows, get_feature_names
from promolift.models.scoring import prepare_offers_for_scoring, score_pairs
from promolift.models.task import SUCCESS_TASK, TrainingTask
from promolift.operators.offers import Vocabulary, offer_features
from promolift.operators.training_table import model_table
from promolift.plans.campaign import Campaign
from promolift.schemas import MEMBER_FEATURES, OFFER_TERMS
from promolift.session import run_concurrently
from promolift.sources.saved import ModelStore
from promolift.sources.scratch import materialize


def train_catalogue_model(campaign: Campaign, learner: Learner, location: str) -> None:
    """Fit a classifier on all complete runs, with one indicator per vocabulary term, and overwrite the saved model."""
    vocabulary = Vocabulary.of(campaign.portfolio)
    offers = offer_features(campaign.portfolio, vocabulary)
    task = TrainingTask(
        SUCCESS_TASK.label, (*MEMBER_FEATURES, *offers.drop("id").columns)
    )
    impact, members = run_concurrently(
        campaign.spark, lambda: campaign.capped_impact, lambda: campaign.members
    )
    train_df = drop_incomplete_rows(
        model_table(impact, members, offers, campaign.threshold), task.features
    )
    model = learner.fit(materialize(train_df, "model-table"), task)
    ModelStore(campaign.spark, location).save(model, vocabulary=asdict(vocabulary))


def score_with_catalogue_model(
    location: str, members: DataFrame, catalogue: DataFrame, drafts: DataFrame
) -> DataFrame:
    """Score every member-offer pair with the saved model, adding its ``feature_count`` and the offer's ``flags_set``.

    Offers are encoded with the vocabulary saved alongside the model, so unseen terms are ignored.
    """
    store = ModelStore(members.sparkSession, location)
    model = store.load()
    vocabulary = Vocabulary(
        **{field: tuple(terms) for field, terms in store.note("vocabulary").items()}
    )
    features = get_feature_names(model)
    flags = array(
        lit(0),
        *(name for name in features if name not in (*MEMBER_FEATURES, *OFFER_TERMS))
    )
    offers = prepare_offers_for_scoring(catalogue, drafts, vocabulary).withColumn(
        "flags_set", size(array_remove(flags, 0))
    )
    return score_pairs(model, members, offers).withColumn(
        "feature_count", lit(len(features))
    )
