"""Score member-offer pairs with a classifier, including offers the member never received."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    getbit,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from promolift.boosting.ensemble import Ensemble
from promolift.boosting.pairs import TopK, predict_pairs
from promolift.functions.numeric import nan_to_null
from promolift.models.learners import Model, with_predicted_label, with_probability
from promolift.operators.bloom import bloom_filter_rows
from promolift.operators.offers import MODEL_VOCABULARY, Vocabulary, offer_features
from promolift.operators.outliers import Fences, clip_to_fences
from promolift.operators.pairing import cross_join_options
from promolift.operators.skew import broadcast_if_small, salted_lookup_join
from promolift.schemas import (
    BASELINE_COLUMN,
    CHANNELS,
    DEMOGRAPHIC_COLUMNS,
    ALL_FEATURES,
    OFFER_TERMS,
)
from promolift.session import get_parallelism

TAILORED_TERMS = ("duration", *CHANNELS)


def prepare_people_for_scoring(
    people: DataFrame, spend_col: str, fences: Mapping[str, Fences]
) -> DataFrame:
    """Convert cleaned profiles to model input, clipping the daily spend in ``spend_col`` as in training."""
    features = people.select(
        col("id").alias("person"),
        nan_to_null(col(spend_col)).alias(BASELINE_COLUMN),
        *DEMOGRAPHIC_COLUMNS
    )
    return clip_to_fences(features.dropna(), fences)


def scorable_members(
    members: DataFrame, baseline: DataFrame, fences: Mapping[str, Fences]
) -> DataFrame:
    """Return model input for the cleaned profiles that have a measured baseline."""
    return prepare_people_for_scoring(
        members.join(baseline.withColumnRenamed("person", "id"), "id"),
        BASELINE_COLUMN,
        fences,
    )


def prepare_offers_for_scoring(
    catalogue: DataFrame,
    drafts: DataFrame | None = None,
    vocabulary: Vocabulary = MODEL_VOCABULARY,
) -> DataFrame:
    """Encode offers and drop those with missing terms. If given, ``drafts`` are appended and flagged by ``is_draft``."""

    def encode_offers(offers: DataFrame) -> DataFrame:
        return (
            offer_features(offers, vocabulary)
            .withColumnRenamed("id", "offer")
            .dropna(subset=list(OFFER_TERMS))
        )

    if drafts is None:
        return encode_offers(catalogue)
    existing = encode_offers(catalogue).withColumn("is_draft", lit(False))
    return existing.unionByName(encode_offers(drafts).withColumn("is_draft", lit(True)))


def _score_cross_join(
    model: Model, rows: DataFrame, options: DataFrame, top_k: TopK | None
) -> DataFrame:
    if isinstance(model, Ensemble):
        return predict_pairs(model, rows, options, "probability", top_k)
    return with_probability(model, cross_join_options(rows, options))


def score_pairs(
    model: Model, people: DataFrame, offers: DataFrame, top_k: TopK | None = None
) -> DataFrame:
    """Score every person-offer pair. If ``top_k`` is given, pairs outside the top k may be omitted.

    People are repartitioned before the cross join, so later per-person operations do not shuffle the pairs.
    """
    partitioned_people = people.repartition(
        get_parallelism(people.sparkSession), "person"
    )
    return with_predicted_label(
        _score_cross_join(model, partitioned_people, offers, top_k)
    )


def score_receipts(
    model: Model, receipts: DataFrame, people: DataFrame, offers: DataFrame
) -> DataFrame:
    """Add a ``scored`` flag to every receipt, and a ``probability`` if both its person and its offer are known.

    A Bloom filter prunes people without a receipt at the scan, so a small batch shuffles few of them.
    """
    with_people = salted_lookup_join(
        receipts,
        bloom_filter_rows(people, receipts, "person"),
        "person",
        spread_by="event_id",
    )
    enriched = with_people.join(broadcast_if_small(offers), "offer", "left")
    flagged = enriched.withColumn(
        "scored", col(BASELINE_COLUMN).isNotNull() & col("duration").isNotNull()
    )
    predictions = with_probability(model, flagged.fillna(0, list(ALL_FEATURES)))
    return predictions.select(
        *receipts.columns,
        "scored",
        when(col("scored"), col("probability")).alias("probability")
    )


def top_n_per_person(scored: DataFrame, n: int, *order_by) -> DataFrame:
    """Return each person's top ``n`` rows in the given order, numbered by ``offer_rank``."""
    rank = row_number().over(Window.partitionBy("person").orderBy(*order_by))
    return scored.withColumn("offer_rank", rank).filter(col("offer_rank") <= n)


def recommend_offers(
    model: Model, people: DataFrame, offers: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` offers most likely to lift each person's spend, breaking ties by lowest offer id."""
    scored = score_pairs(model, people, offers, TopK(n, ["offer"]))
    return top_n_per_person(scored, n, desc("probability"), "offer")


def optimize_offer_terms(
    model: Model, people: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return each person's best offer with the duration and channels that score highest for them.

    Any duration in the catalogue may be combined with any non-empty set of channels. The offer is
    left unchanged unless a variant is strictly better.
    """
    best_offers = recommend_offers(
        model, people, prepare_offers_for_scoring(catalogue), n=1
    )
    scored_terms = struct(*TAILORED_TERMS, "probability")
    best_offers = best_offers.withColumn("unchanged", scored_terms).drop(
        *TAILORED_TERMS, "probability"
    )
    durations = (
        catalogue.select(nan_to_null(col("duration")).alias("duration"))
        .dropna()
        .distinct()
    )
    # Enumerate the non-empty channel sets as bitmasks.
    term_grid = durations.withColumn(
        "mask", explode(sequence(lit(1), lit(2 ** len(CHANNELS) - 1)))
    )
    channel_flags = {
        name: getbit("mask", lit(bit)).cast("int") for bit, name in enumerate(CHANNELS)
    }
    variants = _score_cross_join(
        model,
        best_offers,
        term_grid.withColumns(channel_flags),
        TopK(1, ["mask", "duration"]),
    )
    best_variants = top_n_per_person(
        variants, 1, desc("probability"), "mask", "duration"
    )
    base_prob = col("unchanged.probability")
    optimized = best_variants.withColumn(
        "terms",
        when(col("probability") > base_prob, scored_terms).otherwise(col("unchanged")),
    )
    return optimized.select(
        "person", "offer", base_prob.alias("base_probability"), "terms.*"
    )
