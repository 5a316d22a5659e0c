"""Tests for influence periods, attribution, spend runs and lift against hand-computed values."""

import itertools
import math
from fractions import Fraction
from statistics import mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promolift.operators import influence, lift, receipts
from promolift.operators.attribution import (
    attribute_purchases,
    attribute_purchase_hours,
)
from promolift.operators.exposure import exposure_lift
from tests.support import assert_rows_equal, make_portfolio_df, make_transcript_df

HISTORIES = {
    "bounds": "t0:10 r24:ob v48:ob t48:6 t96:14 c96:ob t120:5 t216:15",
    "overlap": "r0:ob t12:4 v24:ob t48:9 r72:oa v72:oa t96:12 t168:20 t264:8",
    "sent_twice": "r0:oc v24:oc t48:6 t288:27.5 r480:oc v504:oc",
    "unviewed": "r0:oa t24:7 t24:7 c24:oa",
    "no_baseline": "r0:oa v0:oa t24:9",
    "unknown_offer": "r0:oz v6:oz t24:3 c48:oz",
    "zero_baseline": "t0:0 r24:oa v24:oa t48:6",
}


@pytest.fixture(scope="module")
def inputs(spark):
    return make_transcript_df(spark, **HISTORIES), make_portfolio_df(
        spark, oa=2.0, ob=10.0, oc=3.0
    )


def test_influence_periods(inputs):
    periods_df = influence.influence_periods(*inputs)
    assert_rows_equal(
        periods_df.select(
            "person",
            "offer",
            "received_hour",
            "viewed_hour",
            "completed_hour",
            "end_hour",
        ),
        [
            ("bounds", "ob", 24.0, 48.0, 96.0, 96.0),
            ("overlap", "oa", 72.0, 72.0, None, 120.0),
            ("overlap", "ob", 0.0, 24.0, None, 240.0),
            ("sent_twice", "oc", 240.0, 264.0, None, 312.0),
            ("unviewed", "oa", 0.0, None, 24.0, 24.0),
            ("no_baseline", "oa", 0.0, 0.0, None, 48.0),
            ("unknown_offer", "oz", 0.0, 6.0, 48.0, None),
            ("zero_baseline", "oa", 24.0, 24.0, None, 72.0),
        ],
    )


def test_spend_runs(inputs):
    runs_df = lift.build_spend_runs(attribute_purchase_hours(*inputs))
    assert_rows_equal(
        runs_df.selectExpr(
            "person",
            "run",
            "offer",
            "purchases",
            "double(total_spend)",
            "last_day",
            "days",
        ),
        [
            ("bounds", 1, None, 1, 10.0, 0, 1),
            ("bounds", 2, "ob", 2, 20.0, 4, 5),
            ("bounds", 3, None, 2, 20.0, 9, 6),
            ("overlap", 1, None, 1, 4.0, 0, 1),
            ("overlap", 2, "ob", 1, 9.0, 2, 3),
            ("overlap", 3, "oa", 1, 12.0, 4, 3),
            ("overlap", 4, "ob", 1, 20.0, 7, 4),
            ("overlap", 5, None, 1, 8.0, 11, 5),
            ("sent_twice", 1, None, 1, 6.0, 2, 3),
            ("sent_twice", 2, "oc", 1, 27.5, 12, 11),
            ("unviewed", 1, None, 2, 14.0, 1, 2),
            ("no_baseline", 1, "oa", 1, 9.0, 1, 2),
            ("unknown_offer", 1, None, 1, 3.0, 1, 2),
            ("zero_baseline", 1, None, 1, 0.0, 0, 1),
            ("zero_baseline", 2, "oa", 1, 6.0, 2, 3),
        ],
    )


def test_offer_impact(inputs):
    assert_rows_equal(
        lift.offer_impact(*inputs),
        [
            ("bounds", 2, "ob", 4.0, 30 / 7, 14 / 15),
            ("overlap", 2, "ob", 3.0, 2.0, 1.5),
            ("overlap", 3, "oa", 4.0, 2.0, 2.0),
            ("overlap", 4, "ob", 5.0, 2.0, 2.5),
            ("sent_twice", 2, "oc", 2.5, 2.0, 1.25),
            ("zero_baseline", 2, "oa", 2.0, 0.0, math.inf),
        ],
    )


def test_every_buyer_has_baseline_or_is_reported_missing(inputs):
    hours_df = attribute_purchase_hours(*inputs)
    assert_rows_equal(
        lift.buyers_without_baseline(hours_df), [("no_baseline", 1, 1, 9.0)]
    )
    buyers_with_baseline = {
        row.person
        for row in lift.baseline_spend(lift.build_spend_runs(hours_df)).collect()
    }
    assert buyers_with_baseline == set(HISTORIES) - {"no_baseline"}


def test_overlap_resolves_to_smallest_offer_id_regardless_of_view_order(spark):
    transcript_df = make_transcript_df(
        spark, p=HISTORIES["overlap"].replace("oa", "oy")
    )
    impact_df = lift.offer_impact(
        transcript_df, make_portfolio_df(spark, oy=2.0, ob=10.0)
    )
    assert_rows_equal(impact_df, [("p", 2, "ob", 41 / 8, 2.0, 2.5625)])


@pytest.mark.parametrize(
    ("history", "duration"),
    [
        ("r49:o v49:o t121:1 t122:1", 3.0),
        ("r0:o r0:o r0:o r0:o r1:o v0:o t17:1 t18:1", 0.7),
    ],
)
def test_purchase_exactly_at_expiry_is_influenced(spark, history, duration):
    attributed_df = attribute_purchases(
        make_transcript_df(spark, p=history), make_portfolio_df(spark, o=duration)
    ).orderBy("event_id")
    assert [(row.influenced, row.offer) for row in attributed_df.collect()] == [
        (True, "o"),
        (False, "0"),
    ]


def test_zero_baseline_gives_signed_infinity_or_null(spark):
    transcript_df = make_transcript_df(
        spark, refund="t0:0 r9:o v9:o t9:-2", nothing="t0:n/a r9:o v9:o t9:0"
    )
    impact_df = lift.offer_impact(transcript_df, make_portfolio_df(spark, o=1.0))
    assert_rows_equal(
        impact_df.select("person", "lift"), [("refund", -math.inf), ("nothing", None)]
    )


def test_summing_max_amounts_preserves_precision(spark):
    transcript_df = make_transcript_df(
        spark, p="t0:9999999999999999.99 " * 20 + "t1:-9999999999999999.98 " * 20
    )
    baseline_df = lift.baseline_spend(
        lift.build_spend_runs(
            attribute_purchase_hours(transcript_df, make_portfolio_df(spark))
        )
    )
    assert baseline_df.first().total_spend == 0.2


def test_exposure_includes_offers_and_hours_without_purchases(spark):
    transcript_df = make_transcript_df(
        spark,
        p="t0:8 r10:ob v12:ob r20:oa v20:oa t40:6",
        q="r0:forever v0:forever t99:1",
    )
    assert_rows_equal(
        exposure_lift(
            transcript_df, make_portfolio_df(spark, oa=0.5, ob=2.0, forever=math.inf)
        ),
        [
            ("p", "oa", 13, 0.0, 53, 8.0, 0.0),
            ("p", "ob", 34, 6.0, 53, 8.0, (6 / 34) / (8 / 53)),
            ("q", "forever", 100, 1.0, 0, 0.0, None),
        ],
    )


def test_views_and_completions_match_latest_open_receipt(spark):
    transcript_df = make_transcript_df(
        spark,
        p="v0:o r5:o r5:o v7:o v9:o r20:o c20:o v45:o r100:o v124:o c125:o r0:unknown",
    )
    assert_rows_equal(
        receipts.receipt_windows(transcript_df, make_portfolio_df(spark, o=1.0)),
        [
            ("p", "o", 5, 7, None, 29.0, 29.0),
            ("p", "o", 20, None, 20, 44.0, 20.0),
            ("p", "o", 100, 124, None, 124.0, 124.0),
        ],
    )


def test_per_receipt_attribution_credits_purchase_missed_by_averaging(inputs):
    hours_df = receipts.attribute_hours_by_receipt(*inputs).filter(
        "person = 'sent_twice'"
    )
    assert_rows_equal(
        hours_df.select("hour", "offer", "receipt_offer"),
        [(48, None, "oc"), (288, "oc", None)],
    )


DURATIONS = {"x": 0.5, "y": 1.0, "z": 3.0}
_OFFER_EVENT_STRATEGY = st.tuples(
    st.sampled_from("rrvvc"),
    st.integers(0, 60),
    st.sampled_from([*DURATIONS, "unknown"]),
)
_PURCHASE_STRATEGY = st.tuples(st.just("t"), st.integers(0, 150), st.integers(1, 9))


def compute_exact_impact(person, events):
    """Yield one person's expected impact rows from an hour-to-offer mapping built with exact arithmetic."""
    offer_by_hour = {}
    for offer in sorted(DURATIONS, reverse=True):
        received, viewed, completed = (
            [
                Fraction(hour)
                for kind, hour, event_offer in events
                if (kind, event_offer) == (stage, offer)
            ]
            for stage in "rvc"
        )
        if received and viewed:
            end_hour = min(
                mean(received) + int(24 * DURATIONS[offer]),
                mean(completed) if completed else math.inf,
            )
            offer_by_hour.update(
                {hour: offer for hour in range(151) if mean(viewed) <= hour <= end_hour}
            )
    purchases = sorted((hour, amount) for kind, hour, amount in events if kind == "t")
    runs = [
        (offer, list(group))
        for offer, group in itertools.groupby(
            purchases, lambda purchase: offer_by_hour.get(purchase[0])
        )
    ]
    run_days = [
        end - start + 1
        for start, end in itertools.pairwise(
            [0, *(group[-1][0] // 24 for _, group in runs)]
        )
    ]
    run_spend = [sum(amount for _, amount in group) for _, group in runs]
    baseline_indices = [index for index, (offer, _) in enumerate(runs) if offer is None]
    for index, (offer, _) in enumerate(runs):
        if offer and baseline_indices:
            rate = run_spend[index] / run_days[index]
            baseline_rate = sum(run_spend[i] for i in baseline_indices) / sum(
                run_days[i] for i in baseline_indices
            )
            yield person, index + 1, offer, rate, baseline_rate, rate / baseline_rate


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(_OFFER_EVENT_STRATEGY | _PURCHASE_STRATEGY, min_size=15, max_size=30),
        min_size=8,
        max_size=8,
    ),
    st.integers(1, 5),
)
def test_impact_matches_reference_for_any_events_and_partitioning(
    spark, event_logs, num_partitions
):
    histories = {f"p{index}": events for index, events in enumerate(event_logs)}
    encoded_histories = {
        person: " ".join("{}{}:{}".format(*event) for event in events)
        for person, events in histories.items()
    }
    impact_df = lift.offer_impact(
        make_transcript_df(spark, **encoded_histories).repartition(num_partitions),
        make_portfolio_df(spark, **DURATIONS),
    )
    assert_rows_equal(
        impact_df,
        [
            row
            for person, events in histories.items()
            for row in compute_exact_impact(person, events)
        ],
    )
