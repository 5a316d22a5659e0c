"""Queries that build the model table and train, evaluate and explain models."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from promolift.boosting import shapley
from promolift.boosting.training import Execution
from promolift.models import classifiers, inspection, regressors
from promolift.models.learners import (
    UNTUNED_BOOSTED_CLASSIFIER,
    BoostedClassifier,
    BoostedRegressor,
    ForestRegressor,
    Learner,
    LogisticClassifier,
    drop_incomplete_rows,
    with_prediction,
    with_probability,
    with_verdict,
)
from promolift.models.task import SUCCESS_TASK
from promolift.operators.outliers import cap_upper_tail
from promolift.operators.training_table import standardize, with_folds, with_holdout
from promolift.plans.exploration import ANY_LIFT, any_lift_rows
from promolift.queries.common import FAST_BOOSTED_CLASSIFIER, load_campaign
from promolift.schemas import ALL_FEATURES, RUN_KEY
from promolift.session import run_concurrently
from promolift.sources.saved import ModelStore
from promolift.sources.scratch import new_scratch_location

_CLASSIFIER_LEARNERS = {
    "boosted": FAST_BOOSTED_CLASSIFIER,
    "logistic": LogisticClassifier(),
}


def _double_literal(value: float | None, name: str):
    return lit(value).cast("double").alias(name)


def _holdout_report(
    classifier: classifiers.Classifier,
    rows: DataFrame,
    label: str = SUCCESS_TASK.label,
    *extra_columns: Column
) -> DataFrame:
    scored = with_verdict(classifier.model, rows)
    accuracy = _double_literal(classifier.test_accuracy, "test_accuracy")
    return scored.select(
        *RUN_KEY, *extra_columns, label, "is_test", "probability", "predicted", accuracy
    )


def _load_classifier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifiers.split_rows(load_campaign(spark, data_dir).model_table)


def _train_and_save(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    rows = _load_classifier_rows(spark, data_dir)
    classifier = classifiers.load_or_train(
        rows, learner, new_scratch_location(spark, "model"), retrain=True
    )
    return _holdout_report(classifier, rows)


def _train_and_reload(rows: DataFrame) -> classifiers.Classifier:
    """Train and save the full boosted classifier on ``rows``, then reload it from storage."""
    load_or_train = partial(
        classifiers.load_or_train,
        rows,
        BoostedClassifier(),
        new_scratch_location(rows.sparkSession, "model"),
    )
    load_or_train(retrain=True)
    return load_or_train()


def _load_complete_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``holdout_split`` that have no missing values, with their features."""
    return classifiers.split_rows(
        load_campaign(spark, data_dir).model_table, regressors.TEST_SHARE
    )


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled training table: capped impact joined to cleaned profiles and encoded offers."""
    return load_campaign(spark, data_dir).labelled_runs


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the fifteen model features to zero mean and unit variance."""
    return standardize(
        load_campaign(spark, data_dir).model_table.select(*RUN_KEY, *ALL_FEATURES),
        ALL_FEATURES,
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a reproducible random train/test split to the model table, holding out 30% of the rows."""
    return with_holdout(
        model_table(spark, data_dir).select(*RUN_KEY, "binary_lift"),
        regressors.TEST_SHARE,
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the model table into five folds, stratified by label."""
    return with_folds(
        load_campaign(spark, data_dir).model_table.select(*RUN_KEY, "binary_lift"),
        col("binary_lift"),
    )


def train_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the full 1,000-tree classifier, and return its prediction for every run."""
    return _train_and_save(spark, data_dir, BoostedClassifier())


def train_logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the logistic regression model, and return its prediction for every run."""
    return _train_and_save(spark, data_dir, LogisticClassifier())


def tune_boosted_classifier(
    spark: SparkSession, data_dir: str, rounds: int = BoostedClassifier.rounds
) -> DataFrame:
    """Grid search 27 hyperparameter combinations by cross-validated ROC AUC, then refit, evaluate and save the best."""
    search = classifiers.tune(
        _load_classifier_rows(spark, data_dir), BoostedClassifier(rounds=rounds)
    )
    search.classifier.save(ModelStore(spark, new_scratch_location(spark, "model")))
    return search.report(spark)


def race_boosted_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run successive halving over 45 hyperparameter combinations by cross-validated ROC AUC, and save the best."""
    search = classifiers.successive_halving_search(
        _load_classifier_rows(spark, data_dir), BoostedClassifier()
    )
    search.classifier.save(ModelStore(spark, new_scratch_location(spark, "model")))
    return search.report(spark)


def predict_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both classifiers' predictions after reloading, alongside their probabilities before saving."""
    rows = _load_classifier_rows(spark, data_dir)

    def score_round_trip(name: str, learner: Learner) -> DataFrame:
        location = new_scratch_location(spark, "model")
        trained = classifiers.load_or_train(rows, learner, location, retrain=True)
        loaded = classifiers.Classifier.load(ModelStore(spark, location))
        return with_verdict(
            loaded.model, with_probability(trained.model, rows, "trained_probability")
        ).select(
            lit(name).alias("model_name"),
            *RUN_KEY,
            "binary_lift",
            "trained_probability",
            "probability",
            "predicted"
        )

    predictions = run_concurrently(
        spark,
        *(partial(score_round_trip, *item) for item in _CLASSIFIER_LEARNERS.items())
    )
    return reduce(DataFrame.unionByName, predictions)


def any_lift_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether an offer yields any positive lift using untuned boosted trees, and report holdout accuracy."""
    rows = any_lift_rows(load_campaign(spark, data_dir).model_table)
    return _holdout_report(
        classifiers.train(rows, UNTUNED_BOOSTED_CLASSIFIER, ANY_LIFT),
        rows,
        ANY_LIFT.label,
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate boosted trees, logistic regression and a majority-class baseline on the same holdout set."""
    rows = _load_classifier_rows(spark, data_dir)
    trained = classifiers.train_all(rows, _CLASSIFIER_LEARNERS)
    return classifiers.compare_models(
        rows, {name: classifier.model for name, classifier in trained.items()}
    )


def forest_lift_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lift for every run with a random forest, and report its cross-validated mean absolute error."""
    rows = regressors.split_rows(load_campaign(spark, data_dir).model_table)
    forest = ForestRegressor()
    regressor, cv_mae = run_concurrently(
        spark,
        partial(regressors.train, rows, forest),
        partial(regressors.cross_validated_mae, rows, forest),
    )
    scored = with_prediction(regressor.model, rows)
    return scored.select(
        *RUN_KEY, "lift", "is_test", "predicted_lift", _double_literal(cv_mae, "cv_mae")
    )


def boosted_lift_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lift capped at its 98th percentile with boosted trees, and report the holdout R squared."""
    rows = regressors.split_rows(
        cap_upper_tail(load_campaign(spark, data_dir).model_table, "lift", "target")
    )
    regressor = regressors.train(rows, BoostedRegressor(), regressors.CAPPED_LIFT)
    scored = with_prediction(regressor.model, rows)
    return scored.select(
        *RUN_KEY,
        "target",
        "is_test",
        "predicted_lift",
        _double_literal(regressor.test_r2, "test_r2")
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients, showing each feature's effect on the odds of offer success."""
    rows = drop_incomplete_rows(load_campaign(spark, data_dir).model_table)
    return inspection.coefficients(spark, LogisticClassifier().fit(rows))


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance in the boosted classifier."""
    train_rows = _load_classifier_rows(spark, data_dir).filter("NOT is_test")
    return inspection.feature_importance(spark, FAST_BOOSTED_CLASSIFIER.fit(train_rows))


def boosted_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node of the 1,000 trees fitted on the training rows of ``holdout_split``."""
    return (
        _train_and_reload(_load_complete_split_rows(spark, data_dir))
        .model.as_table(spark)
        .drop("missing_left")
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHAP values, in log-odds, per run and feature for the ``boosted_tree_nodes`` model."""
    rows = _load_complete_split_rows(spark, data_dir)
    shap_values = shapley.explain(
        _train_and_reload(rows).model, rows
    ).withColumnRenamed("margin", "log_odds")
    return shap_values.select(
        *RUN_KEY, "feature", "feature_value", "contribution", "base_value", "log_odds"
    )


def feature_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure main effects and pairwise interactions (e.g. member attribute and offer term) on the log-odds."""
    rows = _load_complete_split_rows(spark, data_dir)
    return inspection.interaction_strengths(_train_and_reload(rows).model, rows)


def resume_boosted_training(
    spark: SparkSession, data_dir: str, stop_after: int = 400
) -> DataFrame:
    """Return the learning curve of the ``boosted_tree_nodes`` model when training is stopped once and resumed."""
    rows = _load_complete_split_rows(spark, data_dir)
    execution = Execution(progress=new_scratch_location(spark, "progress"))
    BoostedClassifier(rounds=stop_after).train(
        rows.filter("NOT is_test"), execution=execution
    )
    classifier = classifiers.train(rows, BoostedClassifier(), execution=execution)
    classifier.save(ModelStore(spark, new_scratch_location(spark, "model")))
    curve = classifiers.learning_curve(classifier.model, rows)
    is_reused = (col("round_no") <= classifier.reused_rounds).alias("reused")
    return curve.select("round_no", is_reused, "train_loss", "test_loss", "test_auc")


def classify_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every run, including incomplete ones, with trees that learn a default direction for missing values."""
    rows = with_holdout(
        load_campaign(spark, data_dir).model_table_with_gaps, classifiers.TEST_SHARE
    )
    missing_count = sum(isnull(name).cast("int") for name in ALL_FEATURES).alias(
        "missing_features"
    )
    return _holdout_report(
        _train_and_reload(rows), rows, SUCCESS_TASK.label, missing_count
    )
