"""Lazily derived tables, from a campaign's three inputs to its model table."""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from promolift.functions.clock import HOURS_PER_DAY
from promolift.models.learners import Learner, Model, drop_incomplete_rows
from promolift.models.scoring import scorable_members, prepare_offers_for_scoring
from promolift.models.uptake import build_labelled_receipts
from promolift.operators import lift
from promolift.operators.attribution import attribute_purchase_hours
from promolift.operators.offers import MODEL_VOCABULARY, encode_offers
from promolift.operators.outliers import Fences, clip_to_fences, compute_iqr_fences
from promolift.operators.profiles import clean_profiles, profile_features
from promolift.operators.receipts import receipt_windows
from promolift.operators.training_table import LIFT_THRESHOLD, model_table
from promolift.schemas import MEASURE_COLUMNS
from promolift.session import run_concurrently
from promolift.sources.inputs import Inputs
from promolift.sources.scratch import materialize


@dataclass
class Campaign:
    """A campaign's inputs and derived tables, each computed on first access and materialized to scratch if reused."""

    transcript: DataFrame
    portfolio: DataFrame
    profiles: DataFrame | None = None
    as_of: date | None = None
    threshold: float = LIFT_THRESHOLD

    @classmethod
    def read(
        cls, spark: SparkSession, inputs: Inputs, as_of: date | None = None
    ) -> "Campaign":
        return cls(
            inputs.read_transcript(spark),
            inputs.read_portfolio(spark),
            inputs.read_profiles(spark),
            as_of,
        )

    @property
    def spark(self) -> SparkSession:
        return self.transcript.sparkSession

    @cached_property
    def runs(self) -> DataFrame:
        """All spend runs, each with its member's baseline."""
        runs = lift.build_spend_runs(
            attribute_purchase_hours(self.transcript, self.portfolio)
        )
        return materialize(lift.with_baseline(runs), "spend-runs")

    @cached_property
    def impact(self) -> DataFrame:
        return lift.compute_run_lift(self.runs)

    @cached_property
    def fences(self) -> dict[str, Fences]:
        return compute_iqr_fences(self.impact, MEASURE_COLUMNS)

    @cached_property
    def capped_impact(self) -> DataFrame:
        return clip_to_fences(self.impact, self.fences)

    @cached_property
    def members(self) -> DataFrame:
        """The cleaned profiles."""
        return materialize(
            clean_profiles(self.profiles, self.as_of or date.today()), "clean-profiles"
        )

    @cached_property
    def labelled_runs(self) -> DataFrame:
        """The unmaterialized model table, meant to be read once. Impact and profiles are computed concurrently."""
        impact, members = run_concurrently(
            self.spark, lambda: self.capped_impact, lambda: self.members
        )
        return model_table(
            impact,
            members,
            encode_offers(self.portfolio, MODEL_VOCABULARY),
            self.threshold,
        )

    @cached_property
    def model_table(self) -> DataFrame:
        return materialize(self.labelled_runs, "model-table")

    @cached_property
    def model_table_with_gaps(self) -> DataFrame:
        """The model table without imputation: missing profile values stay null."""
        members = profile_features(self.profiles, self.as_of or date.today())
        offers = encode_offers(self.portfolio, MODEL_VOCABULARY)
        return materialize(
            model_table(self.capped_impact, members, offers, self.threshold),
            "model-table",
        )

    @cached_property
    def scorable_members(self) -> DataFrame:
        """The model features of every member with a cleaned profile and a baseline."""
        members, fences = run_concurrently(
            self.spark, lambda: self.members, lambda: self.fences
        )
        return scorable_members(members, self.runs.filter("run = 1"), fences)

    @cached_property
    def receipts(self) -> DataFrame:
        """One row per offer received, with its view, completion and end times."""
        return materialize(receipt_windows(self.transcript, self.portfolio), "receipts")

    @cached_property
    def receipt_table(self) -> DataFrame:
        """The receipts of scorable members and offers, with their features and outcome labels."""
        receipts, members = run_concurrently(
            self.spark, lambda: self.receipts, lambda: self.scorable_members
        )
        return materialize(
            build_labelled_receipts(
                receipts, members, prepare_offers_for_scoring(self.portfolio)
            ),
            "receipt-table",
        )

    def with_run_starts(self) -> "Campaign":
        """Return a copy whose ``runs`` include ``first_day``, computed in the same pass over the event log."""
        runs = lift.build_spend_runs(
            lift.with_run_start(
                attribute_purchase_hours(self.transcript, self.portfolio)
            ),
            "first_day",
        )
        campaign = replace(self)
        campaign.runs, campaign.members = run_concurrently(
            self.spark,
            lambda: materialize(lift.with_baseline(runs), "spend-runs"),
            lambda: self.members,
        )
        return campaign

    def before(self, day: int) -> "Campaign":
        """Return a copy limited to events before the start of ``day``, reusing the cleaned profiles."""
        snapshot = replace(
            self, transcript=self.transcript.filter(col("time") < day * HOURS_PER_DAY)
        )
        snapshot.members = self.members
        return snapshot

    def fit(self, learner: Learner) -> Model:
        """Fit a ``binary_lift`` classifier on all complete rows, with no holdout for evaluation."""
        return learner.fit(drop_incomplete_rows(self.model_table))
