"""Test that streaming results match batch results after every micro-batch, including retries."""

import re
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from promolift.operators import influence
from promolift.operators.lift import offer_impact
from promolift.sources.saved import TableStore
from promolift.streaming import daily, ingest, lift
from promolift.streaming.runs import run_available_now, read_event_stream
from tests.support import (
    assert_rows_equal,
    make_portfolio_df,
    make_transcript_df,
    only_readable,
    get_query_plan,
    fail_after_next_write,
)

# The second batch contains a late offer-received event for an earlier view. The third resends p's
# offer, which shifts its influence period past the purchase and removes p's only impact row.
BATCHES = [
    {"p": "t0:2 r24:o v24:o t30:6", "q": "t1:1 v25:o t26:5"},
    {"q": "r24:o t2:1.5", "s": "t3:4"},
    {"p": "r240:o v240:o t4:0.25"},
]


def run_batches_with_failures(spark, tmp_path, build_stream):
    """Fail each batch between write and commit, retry it, and yield the cumulative input and stored output."""
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    for batch in BATCHES:
        make_transcript_df(spark, **batch).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        with (
            fail_after_next_write(),
            pytest.raises(StreamingQueryException, match="power cut"),
        ):
            run_available_now(
                build_stream(read_event_stream(spark, input_dir), output=output_dir)
            )
        run_available_now(
            build_stream(read_event_stream(spark, input_dir), output=output_dir)
        )
        yield spark.read.parquet(input_dir), TableStore(spark, output_dir).load()


def test_daily_activity_counts_late_events_and_distinct_members(spark, tmp_path):
    batch_results = run_batches_with_failures(
        spark, tmp_path, daily.track_daily_activity
    )
    first_day_metrics = [
        stored_df.where("day = 0").first()[2:] for _, stored_df in batch_results
    ]
    assert first_day_metrics == [(2, 2, 3.0), (4, 3, 8.5), (5, 3, 8.75)]


def test_streaming_offer_windows_match_batch_result(spark, tmp_path):
    portfolio_df = make_portfolio_df(spark, o=1.0)
    for events_df, stored_df in run_batches_with_failures(
        spark, tmp_path, partial(lift.track_offer_windows, portfolio=portfolio_df)
    ):
        assert_rows_equal(
            stored_df,
            influence.convert_periods_to_days(
                influence.influence_periods(events_df, portfolio_df)
            ),
        )


def test_streaming_offer_impact_matches_batch_result_and_drops_stale_rows(
    spark, tmp_path
):
    portfolio_df = make_portfolio_df(spark, o=1.0)
    members_per_batch = []
    for events_df, stored_df in run_batches_with_failures(
        spark, tmp_path, partial(lift.track_offer_impact, portfolio=portfolio_df)
    ):
        assert_rows_equal(stored_df, offer_impact(events_df, portfolio_df))
        members_per_batch.append({row.person for row in stored_df.collect()})
    assert members_per_batch == [{"p"}, {"p", "q"}, {"q"}]


def test_micro_batch_processes_only_affected_members(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    portfolio_df = make_portfolio_df(spark, o=1.0)
    initial_batch = {f"p{i}": "t0:2 r24:o v24:o t30:6" for i in range(50)}

    def ingest_batch(**batch):
        make_transcript_df(spark, **batch).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        run_available_now(
            lift.track_offer_impact(
                read_event_stream(spark, input_dir), portfolio_df, output_dir
            )
        )

    ingest_batch(**initial_batch)
    with (
        only_readable(TableStore(spark, f"{output_dir}/tallies"), lit("p7")),
        patch.object(
            lift, "rewrite_members", wraps=lift.rewrite_members
        ) as rewrite_spy,
    ):
        ingest_batch(p7="t1:9999999999999999.99 t1:-9999999999999998 t30:x " * 1_000)
    assert not re.search(
        "Python|Pandas|Arrow", get_query_plan(rewrite_spy.call_args.args[2])
    )
    store = TableStore(spark, output_dir)
    assert {
        row.person for row in spark.read.parquet(store.latest().data).collect()
    } == {"p7"}
    assert_rows_equal(
        store.load(), offer_impact(spark.read.parquet(input_dir), portfolio_df)
    )


def test_input_lines_are_imported_exactly_once(spark, tmp_path, location):
    input_dir = Path(tmp_path, "inbox")
    input_dir.mkdir()
    for file_name in ("first.json", "second.json"):
        # The truncated line is synthetic test data.
        (input_dir / file_name).write_text(
            '{"person": "p", "time": 1}\n{"person": "p", "time": 1}\n\n{"pers\n'
        )
        for _ in range(2):
            run_available_now(ingest.import_events(spark, str(input_dir), location))
    imported = ingest.read_imported_events(spark, location)
    assert_rows_equal(imported.table.select("person", "time"), [("p", 1)] * 4)
    quarantined_df = imported.quarantine.select("file_name", "line_text")
    assert_rows_equal(
        quarantined_df, [("first.json", '{"pers'), ("second.json", '{"pers')]
    )
