"""Tests that each spend run's first day is computed in the same pass over the event log that builds the runs."""

from promolift.operators import lift
from promolift.operators.attribution import attribute_purchase_hours
from tests.support import (
    assert_rows_equal,
    make_portfolio_df,
    make_transcript_df,
    get_query_plan,
)


def test_run_start_adds_first_day_without_extra_shuffle(spark):
    transcript_df = make_transcript_df(
        spark, a="t0:1 t30:1 r48:x v49:x t50:2 t80:2 t200:3 t300:3", b="t100:1"
    )
    hours_df = attribute_purchase_hours(transcript_df, make_portfolio_df(spark, x=3.0))
    runs_with_start_df = lift.build_spend_runs(
        lift.with_run_start(hours_df), "first_day"
    )
    runs_df = lift.build_spend_runs(hours_df)
    assert get_query_plan(runs_with_start_df).count("Exchange") == get_query_plan(
        runs_df
    ).count("Exchange")
    assert_rows_equal(
        runs_with_start_df.select("person", "run", "first_day"),
        [("a", 1, 0), ("a", 2, 2), ("a", 3, 8), ("b", 1, 4)],
    )
    assert_rows_equal(runs_with_start_df.drop("first_day"), runs_df)
