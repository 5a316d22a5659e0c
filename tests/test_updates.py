"""Test that upserts and incremental refreshes are idempotent and match a full recomputation."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from promolift.operators.lift import offer_impact
from promolift.operators.updates import merge_event_updates
from promolift.plans import event_log, impact
from promolift.plans.history import EventHistory
from promolift.plans.impact import (
    refresh_from_history,
    refresh_impact,
    load_or_recompute_impact,
)
from promolift.sources.saved import SavedResultNotFoundError, TableStore
from tests.support import (
    assert_rows_equal,
    make_portfolio_df,
    make_transcript_df,
    only_readable,
    fail_after_next_write,
    table,
)

HISTORY = "t0:2 r24:o v24:o t30:6"


@pytest.fixture(scope="module")
def campaign(spark):
    """Return a transcript, updates and a portfolio; the updates reassign one influenced purchase and correct another twice."""
    update_rows = [
        ("gains", "transaction", 31, {"amount": "6"}, 4, 1),
        ("fixed", "transaction", 30, {"amount": "99"}, 12, 1),
        ("fixed", "transaction", 30, {"amount": "8", "note": "corrected"}, 12, 2),
        ("fixed", "transaction", 30, {"amount": "8", "note": "corrected"}, 12, 2),
        (None, None, None, None, 99, 2),
    ]
    transcript_df = make_transcript_df(
        spark, loses=HISTORY, gains=HISTORY, fixed=HISTORY, untouched=HISTORY
    )
    return (
        transcript_df,
        table(spark, "transcript_updates", update_rows),
        make_portfolio_df(spark, o=1.0),
    )


def test_upsert_handles_duplicate_and_out_of_order_batches(spark, campaign, location):
    transcript_df, updates_df, _ = campaign
    event_log.init_event_log(transcript_df, location)
    for batch_no in (2, 1, 2, 1):
        event_log.upsert_batch(updates_df.filter(f"batch_no = {batch_no}"), location)
    stored_df = TableStore(spark, location).load()
    assert stored_df.count() == 17
    assert_rows_equal(
        stored_df.filter("batch_no IS NOT NULL").selectExpr(
            "event_id", "batch_no", "person", "map_values(value)"
        ),
        [
            (4, 1, "gains", ["6"]),
            (12, 2, "fixed", ["8", "corrected"]),
            (99, 2, None, None),
        ],
    )


def test_upsert_does_not_read_original_event_log(spark, campaign, location):
    transcript_df, updates_df, _ = campaign
    event_log.init_event_log(transcript_df, location)
    original_contents = {
        path: path.read_bytes() for path in Path(location).rglob("*.parquet")
    }
    for path in original_contents:
        path.write_text("made unreadable for the test")
    event_log.upsert_batches(updates_df, location)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_rows_equal(
        TableStore(spark, location).load(),
        merge_event_updates(transcript_df, updates_df).select(updates_df.columns),
    )


def test_saved_impact_is_reused_until_update_is_requested(campaign, location):
    transcript_df, _, portfolio_df = campaign
    with pytest.raises(SavedResultNotFoundError):
        load_or_recompute_impact(transcript_df, portfolio_df, location)
    load_or_recompute_impact(transcript_df, portfolio_df, location, update=True)
    assert (
        load_or_recompute_impact(transcript_df.limit(0), portfolio_df, location).count()
        == 4
    )
    assert (
        load_or_recompute_impact(
            transcript_df.limit(0), portfolio_df, location, update=True
        ).count()
        == 0
    )


def test_refresh_is_idempotent_and_writes_only_affected_members(
    spark, campaign, location
):
    transcript_df, updates_df, portfolio_df = campaign
    with pytest.raises(SavedResultNotFoundError):
        refresh_impact(transcript_df, updates_df, portfolio_df, location)
    load_or_recompute_impact(transcript_df, portfolio_df, location, update=True)
    store = TableStore(spark, location)
    for _ in range(2):
        refresh_impact(transcript_df, updates_df, portfolio_df, location)
        assert_rows_equal(
            store.load().select("person", "lift"),
            [("gains", 3.0), ("fixed", 2.0), ("untouched", 1.5)],
        )
    assert_rows_equal(
        store.load(),
        offer_impact(merge_event_updates(transcript_df, updates_df), portfolio_df),
    )
    assert {
        row.person for row in spark.read.parquet(store.latest().data).collect()
    } == {"loses", "gains", "fixed"}


def test_history_refresh_handles_out_of_order_duplicate_and_retried_batches(
    spark, campaign, location
):
    (transcript_df, updates_df, portfolio_df), history = campaign, EventHistory(
        spark, f"{location}/history"
    )
    history.start(transcript_df)
    load_or_recompute_impact(transcript_df, portfolio_df, location, update=True)
    refresh_from_history(
        history, updates_df.filter("batch_no = 2"), portfolio_df, location
    )
    with fail_after_next_write(), pytest.raises(OSError, match="power cut"):
        refresh_from_history(
            history, updates_df.filter("batch_no = 1"), portfolio_df, location
        )
    for condition in ("batch_no = 1", "batch_no = 2", "false"):
        refresh_from_history(
            history, updates_df.filter(condition), portfolio_df, location
        )
    merged_df = merge_event_updates(transcript_df, updates_df)
    assert_rows_equal(
        TableStore(spark, location).load(), offer_impact(merged_df, portfolio_df)
    )
    assert_rows_equal(
        history.events.load(),
        merged_df.filter("person IS NOT NULL").select(transcript_df.columns),
    )


def test_single_member_refresh_reads_one_history_bucket(spark, location):
    transcript_df = make_transcript_df(spark, **{f"p{i}": HISTORY for i in range(40)})
    portfolio_df = make_portfolio_df(spark, o=1.0)
    history = EventHistory(spark, f"{location}/history", buckets=16)
    history.start(transcript_df)
    load_or_recompute_impact(transcript_df, portfolio_df, location, update=True)
    correction_df = table(
        spark, "transcript_updates", [("p1", "transaction", 30, {"amount": "9"}, 8, 1)]
    )
    with (
        only_readable(history.events, lit("p1")),
        only_readable(history.owners, lit(8).cast("long")),
        patch.object(
            impact, "rewrite_members", wraps=impact.rewrite_members
        ) as rewrite_spy,
    ):
        refresh_from_history(history, correction_df, portfolio_df, location)
    scanned_files = [
        Path(uri)
        for uri in rewrite_spy.call_args.args[2].inputFiles()
        if history.events.location in uri
    ]
    assert (
        len(scanned_files) == 2
        and len({path.parent.name for path in scanned_files}) == 1
    )
    assert_rows_equal(
        TableStore(spark, location).load(),
        offer_impact(merge_event_updates(transcript_df, correction_df), portfolio_df),
    )
