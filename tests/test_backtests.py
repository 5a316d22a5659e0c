"""Tests that backtests avoid look-ahead leakage and exclude conflicting or malformed market records."""

import json

from promolift.plans import backtests
from promolift.plans.campaign import Campaign
from promolift.queries.common import AS_OF_DATE
from promolift.schemas import FEED_SCHEMAS
from promolift.sources.feeds import ImportedFeed
from promolift.sources.saved import TableStore
from tests.support import (
    assert_rows_equal,
    make_portfolio_df,
    parse_event_rows,
    make_transcript_df,
    table,
)

PERSONS = [f"p{i}" for i in range(1, 9)]


def make_campaign_data(spark, later_events=""):
    """Build a campaign in which the early offer lifts spend only for members with a low baseline."""
    histories = {
        person: f"t0:{person[1]} r24:early v24:early t30:10 {later_events}"
        for person in PERSONS
    }
    profiles_df = table(
        spark,
        "member_profiles",
        [(person, "F", 30, 1.0, 20240101) for person in [*PERSONS, "newcomer"]],
    )
    return Campaign(
        make_transcript_df(spark, newcomer=later_events, **histories),
        make_portfolio_df(spark, early=1.0, late=3.0),
        profiles_df,
        AS_OF_DATE,
    )


def test_events_after_cutoff_change_labels_but_not_predictions(spark):
    def run_backtest(spend):
        later_events = f"r96:late v96:late t96:{spend} t150:0 t400:{100 - spend}"
        return (
            backtests.rolling_backtest(
                make_campaign_data(spark, later_events), [6, 1, 4]
            )
            .orderBy("person")
            .toPandas()
        )

    lift_pdf = run_backtest(99)
    no_lift_pdf = run_backtest(0)
    assert (
        list(lift_pdf.person) == PERSONS
        and set(lift_pdf.cutoff_day) == {4}
        and set(lift_pdf.training_rows) == {8}
    )
    assert (
        lift_pdf.binary_lift.all()
        and not no_lift_pdf.binary_lift.any()
        and lift_pdf.cutoff_auc.isna().all()
    )
    assert list(lift_pdf.past_baseline) == list(range(1, 9))
    assert (lift_pdf.probability - no_lift_pdf.probability).abs().max() < 1e-9


def test_market_validation_drops_conflicting_ids_and_quarantines_malformed_lines(
    spark, tmp_path, location
):
    home_campaign = make_campaign_data(spark)
    profile_values = ("F", 118, None, 20240101)
    offers = [("o", "bogo", 5, 2, days, ["web"]) for days in (0.1, 1.0)]
    baseline_spends = {"twice": 1, "big": 500, "unsure": 1}
    history = "r24:o v24:o t30:9 r99:x v99:x t99:9"
    rows_by_feed = {
        "portfolio": offers + [("x", "bogo", 5, reward, 1.0, []) for reward in (1, 2)],
        "profile": [
            (person, *profile_values) for person in (*baseline_spends, "twice", None)
        ]
        + [("unsure", "M", *profile_values[1:])],
        "transcript": parse_event_rows(
            {
                person: f"t0:{baseline} {history}"
                for person, baseline in baseline_spends.items()
            }
        ),
    }
    for feed, rows in rows_by_feed.items():
        # Deliberately end each file with a truncated JSON line.
        (tmp_path / feed).write_text(
            "".join(
                json.dumps(dict(zip(FEED_SCHEMAS[feed].names, row))) + "\n"
                for row in rows
            )
            + "{"
        )
    backtests.train_and_save_home_model(home_campaign, location)
    source_paths = {feed: str(tmp_path / feed) for feed in rows_by_feed}
    output_path = str(tmp_path / "market")
    scored_df = backtests.validate_in_market(
        source_paths, output_path, location, home_campaign.profiles, AS_OF_DATE
    )
    assert_rows_equal(
        scored_df.drop("probability"),
        [("twice", 2, "o", 1.0, True, 1.0), ("big", 2, "o", 11.5, False, 1.0)],
    )
    assert_rows_equal(
        ImportedFeed(
            TableStore(spark, f"{output_path}/profile").load()
        ).quarantine.select("line_text"),
        [("{",)],
    )
