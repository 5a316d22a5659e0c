"""Tests for feature encoding of the offer catalogue."""

import math

from promolift.operators.offers import MODEL_VOCABULARY, Vocabulary, encode_offers
from tests.support import assert_rows_equal, table

OFFERS = [
    ("oa", "bogo_plus", 8, 7, 2.0, ["web", "email", "web", None]),
    ("ob", "bogo", 15, None, math.nan, ["Email"]),
    ("oc", None, 0, 0, 3.0, None),
]


def test_channels_match_exactly_and_types_by_substring(spark):
    assert_rows_equal(
        encode_offers(table(spark, "portfolio", OFFERS), MODEL_VOCABULARY),
        [
            ("oa", 7, 8, 2.0, 1, 0, 0, 1, 1, 0, 0),
            ("ob", None, 15, None, 0, 0, 0, 0, 1, 0, 0),
            ("oc", 0, 0, 3.0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_vocabulary_is_inferred_from_catalogue_by_default(spark):
    encoded_df = encode_offers(table(spark, "portfolio", OFFERS)).drop(
        "reward", "difficulty", "duration"
    )
    assert encoded_df.columns == ["id", "Email", "email_", "web", "bogo", "bogo_plus"]
    assert_rows_equal(
        encoded_df,
        [("oa", 0, 1, 1, 1, 1), ("ob", 1, 0, 0, 1, 0), ("oc", 0, 0, 0, 0, 0)],
    )


def test_new_offers_are_encoded_with_catalogue_columns(spark):
    portfolio_df = table(spark, "portfolio", OFFERS)
    drafts_df = table(
        spark, "draft_offers", [("new", "weekend_bogo", 1, 1, 1.0, ["sms", "web"])]
    )
    encoded_df = encode_offers(drafts_df, Vocabulary.of(portfolio_df))
    assert encoded_df.columns == encode_offers(portfolio_df).columns
    assert_rows_equal(encoded_df, [("new", 1, 1, 1.0, 0, 0, 1, 1, 0)])
