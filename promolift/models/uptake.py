"""Model the response to an offer: whether it is viewed and completed, and the subsequent spend."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from promolift.functions.numeric import is_finite
from promolift.models.learners import (
    Learner,
    LogisticClassifier,
    Model,
    drop_incomplete_rows,
    with_probability,
)
from promolift.models.scoring import score_pairs
from promolift.models.segments import SEGMENTS
from promolift.models.task import TrainingTask
from promolift.operators.outliers import cap_upper_tail
from promolift.operators.skew import broadcast_if_small
from promolift.schemas import CHANNELS, OFFER_TERMS, OFFER_TYPES, RECEIPT_KEY
from promolift.session import run_concurrently
from promolift.sources.scratch import materialize

VIEW_TASK = TrainingTask("viewed", key=RECEIPT_KEY)
COMPLETION_TASK = TrainingTask("completed", key=RECEIPT_KEY)
# Segments are unordered categories, so they are one-hot encoded.
_SEGMENT_FLAGS = tuple(f"in_segment_{number}" for number in range(SEGMENTS))
POST_RECEIPT_SPEND_TASK = TrainingTask(
    "target", (*_SEGMENT_FLAGS, *OFFER_TERMS, *CHANNELS), RECEIPT_KEY
)

DIFFICULTY_FACTORS = (0.5, 1.0, 1.5)


def build_labelled_receipts(
    receipts: DataFrame, people: DataFrame, offers: DataFrame
) -> DataFrame:
    """Inner-join receipts to person and offer features, and add the ``viewed`` and ``completed`` labels."""
    labels = (
        col(f"{task.label}_hour").isNotNull().alias(task.label)
        for task in (VIEW_TASK, COMPLETION_TASK)
    )
    return (
        receipts.select(*RECEIPT_KEY, *labels)
        .join(people, "person")
        .join(broadcast_if_small(offers), "offer")
    )


def build_spend_examples(
    receipt_spend: DataFrame, segments: DataFrame, offers: DataFrame
) -> DataFrame:
    """Join the ``spend`` after each receipt to the member's segment and the offer's terms, and add a capped ``target``."""
    segment_flags = (
        (col("segment") == index).cast("int").alias(name)
        for index, name in enumerate(_SEGMENT_FLAGS)
    )
    members = segments.select(col("id").alias("person"), "segment", *segment_flags)
    joined = receipt_spend.join(members, "person").join(
        broadcast_if_small(offers), "offer"
    )
    return cap_upper_tail(
        materialize(joined, "following-spend"), "spend", POST_RECEIPT_SPEND_TASK.label
    )


@dataclass(frozen=True)
class ResponseModel:
    """Lift, view and completion classifiers, with the range of terms observed in training for each offer type."""

    success: Model
    viewing: Model
    completion: Model
    mean_lifts: tuple[float, float]
    observed_terms: DataFrame

    @classmethod
    def fit(
        cls,
        runs: DataFrame,
        receipts: DataFrame,
        learner: Learner = LogisticClassifier(),
    ) -> "ResponseModel":
        """Fit on a model table and the output of ``build_labelled_receipts``, without a holdout set."""
        lifts = (
            avg(when(col("binary_lift") == is_success, col("lift")))
            for is_success in (True, False)
        )
        mean_lifts = runs.filter(is_finite(col("lift"))).agg(
            *(coalesce(lift, lit(1.0)) for lift in lifts)
        )
        term_ranges = (
            array(F.min(term), F.max(term)).alias(f"observed_{term}")
            for term in OFFER_TERMS
        )
        fitted = run_concurrently(
            runs.sparkSession,
            lambda: learner.fit(drop_incomplete_rows(runs)),
            lambda: learner.fit(receipts, VIEW_TASK),
            lambda: learner.fit(receipts, COMPLETION_TASK),
            lambda: tuple(mean_lifts.first()),
            lambda: materialize(
                receipts.groupBy(*OFFER_TYPES).agg(*term_ranges), "observed-terms"
            ),
        )
        return cls(*fitted)

    def estimate(
        self,
        people: DataFrame,
        offers: DataFrame,
        factors: Sequence[float] = DIFFICULTY_FACTORS,
    ) -> DataFrame:
        """Score every person-offer pair at the offer's difficulty times each factor, rounded up.

        Adds the success ``probability``, ``view_chance``, ``completion_chance`` and ``expected_lift``.
        Terms outside the observed range for the offer type are flagged as ``extrapolated``.
        """
        difficulties = array_distinct(
            array(*(ceil(col("difficulty") * float(factor)) for factor in factors))
        )
        term_ranges = {term: col(f"observed_{term}") for term in OFFER_TERMS}
        is_in_range = reduce(
            and_,
            (
                col(term).between(bounds[0], bounds[1])
                for term, bounds in term_ranges.items()
            ),
        )
        # Safe to broadcast: three offer type flags give at most eight rows.
        variants = (
            offers.withColumn("difficulty", explode(difficulties))
            .join(broadcast(self.observed_terms), list(OFFER_TYPES), "left")
            .select(
                *offers.columns, (~is_in_range.eqNullSafe(True)).alias("extrapolated")
            )
        )
        scored = with_probability(
            self.viewing, score_pairs(self.success, people, variants), "view_chance"
        )
        success_lift, failure_lift = self.mean_lifts
        expected_lift = (
            col("probability") * success_lift + (1 - col("probability")) * failure_lift
        )
        return with_probability(
            self.completion, scored, "completion_chance"
        ).withColumn("expected_lift", expected_lift)
