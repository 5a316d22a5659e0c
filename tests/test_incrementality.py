"""The comparison against the control group (members sent no offer) sizes its partitions by member and period count."""

from unittest.mock import patch

from promolift.operators import incrementality
from promolift.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    make_portfolio_df,
    max_partition_size,
    make_transcript_df,
)


def test_spend_partitions_stay_near_target_size(spark):
    histories = {
        f"m{i}": f"t1:{i}" + (" r0:short r0:long", "")[i % 2] for i in range(400)
    }
    profiles_df = spark.range(400).selectExpr("concat('m', id) AS id")
    max_sizes = {}

    def spy_materialize(df, purpose):
        if purpose in ("spends", "spend-counts"):
            max_sizes[purpose] = max_partition_size(df)
        return materialize(df, purpose)

    with patch.multiple(
        incrementality, SPENDS_PER_TASK=50, materialize=spy_materialize
    ):
        inputs = (
            make_transcript_df(spark, **histories),
            make_portfolio_df(spark, short=1.0, long=2.0),
            profiles_df,
        )
        result_df = incrementality.offer_incrementality(*inputs, cap_at=1.0)
    assert max_sizes["spends"] < 100 and max_sizes["spend-counts"] < 100
    assert_rows_equal(
        result_df,
        [
            (offer, 0, 200, 200, 199.0, 200.0, -1.0, 134**0.5)
            for offer in ("short", "long")
        ],
    )
