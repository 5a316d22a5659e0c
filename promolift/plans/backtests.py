"""Out-of-time and out-of-market validation of lift models, which a random holdout cannot give, and market adaptation."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    struct,
)

from promolift.boosting.ensemble import Ensemble
from promolift.models.adaptation import adapt_model
from promolift.models.classifiers import TEST_SHARE
from promolift.models.learners import (
    BoostedClassifier,
    Learner,
    LogisticClassifier,
    drop_incomplete_rows,
    with_probability,
)
from promolift.models.scoring import prepare_offers_for_scoring
from promolift.operators.influence import offer_durations
from promolift.operators.metrics import log_loss, roc_auc
from promolift.operators.offers import MODEL_VOCABULARY, encode_offers
from promolift.operators.outliers import Fences, clip_to_fences
from promolift.operators.profiles import clean_non_member_profiles
from promolift.operators.skew import broadcast_if_small
from promolift.operators.training_table import model_table, with_holdout
from promolift.plans.campaign import Campaign
from promolift.plans.impact import load_or_recompute_impact
from promolift.plans.ingest import RelabelFn, import_feeds
from promolift.schemas import BASELINE_COLUMN, RUN_KEY
from promolift.session import run_concurrently
from promolift.sources.saved import ModelStore, TableStore
from promolift.sources.scratch import materialize


def rolling_backtest(
    campaign: Campaign,
    cutoff_days: Sequence[int],
    learner: Learner = LogisticClassifier(),
) -> DataFrame:
    """Score each run as of the latest ``cutoff_day`` on or before its first purchase.

    Lift, fences, baselines and the model are all rebuilt from the events before the cutoff, so later
    events never leak into ``probability``. Runs of members with no baseline yet are excluded, as are all
    runs of a cutoff whose training data lacks either class. ``cutoff_auc`` is the ROC AUC per cutoff.
    """
    if not cutoff_days:
        raise ValueError("There must be at least one cutoff")
    full_campaign = campaign.with_run_starts()
    run_starts = full_campaign.runs.filter("offer IS NOT NULL").select(
        *RUN_KEY, "first_day"
    )
    outcomes = full_campaign.labelled_runs.select(
        *RUN_KEY, "offer", "binary_lift"
    ).join(run_starts, list(RUN_KEY))
    outcomes, offers = materialize(outcomes, "outcomes"), broadcast_if_small(
        prepare_offers_for_scoring(campaign.portfolio)
    )

    def score_period(cutoff: int, next_cutoff: float) -> DataFrame:
        snapshot = campaign.before(cutoff)
        row_count, class_count = (
            drop_incomplete_rows(snapshot.model_table)
            .agg(count("*"), count_distinct("binary_lift"))
            .first()
        )
        period_runs = outcomes.filter(
            (col("first_day") >= cutoff) & (col("first_day") < next_cutoff)
        )
        features_df = period_runs.join(snapshot.scorable_members, "person").join(
            offers, "offer"
        )
        if class_count == 2:
            scored_df = with_probability(snapshot.fit(learner), features_df)
        else:
            scored_df = features_df.limit(0).withColumn("probability", lit(0.0))
        cutoff_columns = lit(cutoff).alias("cutoff_day"), lit(row_count).cast(
            "long"
        ).alias("training_rows")
        baseline = col(BASELINE_COLUMN).alias("past_baseline")
        return scored_df.select(
            *RUN_KEY, "offer", *cutoff_columns, baseline, "binary_lift", "probability"
        )

    periods = pairwise([*sorted(set(cutoff_days)), math.inf])
    period_dfs = run_concurrently(
        campaign.spark, *(partial(score_period, *period) for period in periods)
    )
    scored_df = materialize(reduce(DataFrame.unionByName, period_dfs), "rated-runs")
    auc_df = roc_auc(scored_df, "binary_lift", "probability", ["cutoff_day"])
    return scored_df.join(broadcast(auc_df), "cutoff_day").select(
        *scored_df.columns, col("roc_auc").alias("cutoff_auc")
    )


def train_and_save_home_model(
    campaign: Campaign, location: str, learner: Learner = LogisticClassifier()
) -> None:
    """Fit a classifier on all complete runs and save it with its lift threshold and baseline outlier fences."""
    ModelStore(campaign.spark, location).save(
        campaign.fit(learner),
        fences=campaign.fences[BASELINE_COLUMN],
        threshold=campaign.threshold,
    )


def validate_in_market(
    sources: dict[str, str],
    output: str,
    model_location: str,
    home_profiles: DataFrame,
    as_of: date,
    relabel: RelabelFn | None = None,
) -> DataFrame:
    """Build a market's runs from JSON-lines files and return each with its label and the saved model's ``probability``.

    ``sources`` maps the portfolio, profile and transcript feeds to their files. The imported and
    quarantined rows, the impact table and the scored runs are saved under ``output``. Missing profile
    values are imputed from ``home_profiles``. Ids with conflicting records are dropped, except that an
    offer listed with several durations takes the longest. ``market_auc`` is computed over all rows.
    """
    spark = home_profiles.sparkSession
    store = ModelStore(spark, model_location)
    scored_df = with_probability(
        store.load(),
        _build_market_runs(sources, output, store, home_profiles, as_of, relabel),
    )
    scored_df = scored_df.select(
        *RUN_KEY, "offer", BASELINE_COLUMN, "binary_lift", "probability"
    )
    saved_df = TableStore(spark, f"{output}/rated_runs").save(scored_df)
    return saved_df.withColumn(
        "market_auc",
        roc_auc(saved_df, "binary_lift", "probability").select("roc_auc").scalar(),
    )


def adapt_to_market(
    sources: dict[str, str],
    output: str,
    model_location: str,
    home_profiles: DataFrame,
    as_of: date,
    relabel: RelabelFn | None = None,
    learner: BoostedClassifier = BoostedClassifier(),
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Continue training a saved boosted model on the runs of ``validate_in_market`` and save it under ``output``.

    Each run gets a ``home_probability`` and a ``probability`` after ``added_trees`` more trees, possibly
    zero. The holdout is split by member. ``home_test_loss`` and ``test_loss`` are the two models' mean
    log loss on the holdout, or null if it is empty. The home model is not modified.
    """
    spark = home_profiles.sparkSession
    store = ModelStore(spark, model_location)
    if not isinstance(home_model := store.load(), Ensemble):
        raise ValueError(
            f"Only boosted trees can be adapted, and {model_location} holds another kind of model"
        )
    runs = _build_market_runs(sources, output, store, home_profiles, as_of, relabel)
    runs = materialize(with_holdout(runs, test_share, key=["person"]), "market-runs")
    adapted = adapt_model(home_model, runs.filter("NOT is_test"), learner)
    metadata = {name: store.note(name) for name in ("fences", "threshold")}
    ModelStore(spark, f"{output}/adapted_model").save(
        adapted.model, added_trees=adapted.added_trees, **metadata
    )

    scored_df = runs.select(
        *RUN_KEY, "offer", "binary_lift", "is_test", *home_model.features
    )
    loss_exprs = {}
    for prefix, model in (("home_", home_model), ("", adapted.model)):
        scored_df = scored_df.withColumn(f"{prefix}log_odds", model.margin())
        scored_df = scored_df.withColumn(
            f"{prefix}probability", model.prediction(col(f"{prefix}log_odds"))
        )
        loss_exprs[f"{prefix}test_loss"] = avg(
            log_loss(col("binary_lift"), col(f"{prefix}log_odds"))
        )
    saved_df = TableStore(spark, f"{output}/adapted_runs").save(
        scored_df.drop(*home_model.features)
    )
    test_losses = {
        name: saved_df.filter("is_test").agg(loss).scalar()
        for name, loss in loss_exprs.items()
    }
    return saved_df.drop("home_log_odds", "log_odds").withColumns(
        {"added_trees": lit(adapted.added_trees), **test_losses}
    )


def _build_market_runs(
    sources: dict[str, str],
    output: str,
    store: ModelStore,
    home_profiles: DataFrame,
    as_of: date,
    relabel: RelabelFn | None,
) -> DataFrame:
    """Return the complete rows of a market's model table, using the fences and threshold saved in ``store``."""
    spark = home_profiles.sparkSession
    feeds = import_feeds(spark, sources, output, relabel)
    portfolio = feeds["portfolio"].table
    profiles = materialize(
        _deduplicate_and_drop_conflicts(feeds["profile"].table), "profiles"
    )
    impact, members = run_concurrently(
        spark,
        lambda: load_or_recompute_impact(
            feeds["transcript"].table, portfolio, f"{output}/offer_impact", update=True
        ),
        lambda: clean_non_member_profiles(profiles, home_profiles, as_of),
    )
    resolved_portfolio = portfolio.drop("duration").join(
        offer_durations(portfolio), col("id") == col("offer")
    )
    offers = _deduplicate_and_drop_conflicts(
        encode_offers(resolved_portfolio, MODEL_VOCABULARY)
    )
    capped_impact = clip_to_fences(
        impact, {BASELINE_COLUMN: Fences(*store.note("fences"))}
    )
    return drop_incomplete_rows(
        model_table(capped_impact, members, offers, store.note("threshold"))
    )


def _deduplicate_and_drop_conflicts(df: DataFrame) -> DataFrame:
    """Return one row per non-null id, dropping ids whose rows are not all identical."""
    row_struct = struct(*df.columns)
    per_id = (
        df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min(row_struct).alias("first"), F.max(row_struct).alias("last"))
    )
    return per_id.filter("first <=> last").select("first.*")
