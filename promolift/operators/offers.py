"""Encode the offer catalogue as numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)

from promolift.functions.numeric import nan_to_null
from promolift.operators.pairing import cross_join_options
from promolift.schemas import CHANNELS, OFFER_TERMS, OFFER_TYPES

MAX_FLAG_COLUMNS = 1_000


@dataclass(frozen=True)
class Vocabulary:
    """The channels and offer types to encode as flag columns."""

    channels: Sequence[str]
    offer_types: Sequence[str]

    @classmethod
    def of(cls, portfolio: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the catalogue's distinct terms, sorted by code point."""
        terms = sorted(_terms(portfolio).distinct().take(MAX_FLAG_COLUMNS + 1))
        if len(terms) > MAX_FLAG_COLUMNS:
            raise ValueError(
                f"More than {MAX_FLAG_COLUMNS} terms; use term_flags, which gives a row per term"
            )
        return cls(
            *(
                tuple(term for kind, term in terms if kind == target_kind)
                for target_kind in ("channel", "offer_type")
            )
        )


MODEL_VOCABULARY = Vocabulary(CHANNELS, OFFER_TYPES)


def _terms(portfolio: DataFrame) -> DataFrame:
    channels = portfolio.selectExpr(
        "'channel' AS kind", "explode(array_distinct(channels)) AS term"
    )
    offer_types = portfolio.selectExpr("'offer_type' AS kind", "offer_type AS term")
    return channels.unionByName(offer_types).filter("term IS NOT NULL")


def _term_flag(kind: str, term: Column) -> Column:
    """Return a 0/1 flag. Channels match exactly; offer types match by substring, so bogo_plus matches bogo."""
    matches = (
        array_contains("channels", term)
        if kind == "channel"
        else col("offer_type").contains(term)
    )
    return when(matches, 1).otherwise(0)


def term_frequencies(portfolio: DataFrame) -> DataFrame:
    """Count the offers that use each channel and offer type, and rank the terms within each kind."""
    rank_window = Window.partitionBy("kind").orderBy(desc("offers"), "term")
    counts = _terms(portfolio).groupBy("kind", "term").agg(count("*").alias("offers"))
    return counts.withColumn("term_rank", row_number().over(rank_window))


def encode_offers(offers: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Return each offer's id and numeric attributes, with a 0/1 column per vocabulary term.

    The vocabulary is derived from ``offers`` by default. Spark column names are case-insensitive,
    so colliding names (``email`` after ``Email``) get trailing underscores.
    """
    vocabulary = vocabulary or Vocabulary.of(offers)
    used_names, flags = {"", "id", *OFFER_TERMS}, []
    for kind, terms in (
        ("channel", vocabulary.channels),
        ("offer_type", vocabulary.offer_types),
    ):
        for term in terms:
            name = term
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            flags.append(_term_flag(kind, lit(term)).alias(name))
    return offers.select(
        "id",
        "reward",
        "difficulty",
        nan_to_null(col("duration")).alias("duration"),
        *flags,
    )


def offer_features(offers: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode_offers`` with column names that are safe to use as model input.

    Custom terms may contain any character or collide with a feature such as ``age``, so their flags are numbered.
    """
    encoded = encode_offers(offers, vocabulary)
    if vocabulary == MODEL_VOCABULARY:
        return encoded
    flag_names = (
        f"flag_{index}"
        for index in range(len(vocabulary.channels) + len(vocabulary.offer_types))
    )
    return encoded.toDF("id", *OFFER_TERMS, *flag_names)


def term_flags(offers: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return one row with a 0/1 flag per offer and catalogue term. Terms found only in ``offers`` are ignored."""
    term = col("term")
    flag = when(col("kind") == "channel", _term_flag("channel", term)).otherwise(
        _term_flag("offer_type", term)
    )
    return cross_join_options(offers, _terms(portfolio).distinct()).select(
        "id", "kind", "term", flag.alias("flag")
    )
