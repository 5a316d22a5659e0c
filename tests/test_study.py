"""Test that the study pipeline resumes, recomputes only stale stages, and runs from the CLI."""

from dataclasses import replace

import pytest

from promolift.cli import main
from promolift.models.learners import BoostedClassifier, LogisticClassifier
from promolift.plans.study import (
    BOOSTED,
    CAPPED,
    IMPACT,
    LOGISTIC,
    MODEL_TABLE,
    PROFILES,
    StudyPipeline,
)
from promolift.queries.catalogue import discover_queries
from promolift.queries.common import AS_OF_DATE
from promolift.sources.inputs import Inputs
from promolift.sources.replay import restore_files
from promolift.sources.saved import TableStore
from promolift.sources.tables import read_table
from tests.support import (
    assert_matches_reference_query,
    get_data_dir,
    fail_after_next_write,
)


def get_recomputed_stages(report_df):
    return [row.stage for row in report_df.collect() if not row.reused]


def test_study_recomputes_only_incomplete_or_stale_stages(spark, location):
    data_dir = get_data_dir("sf0.001")
    fast_classifiers = {
        "boosted": BoostedClassifier(rounds=2),
        "logistic": LogisticClassifier(max_iterations=3),
    }
    study = StudyPipeline(
        spark,
        Inputs.in_folder(spark, data_dir),
        location,
        AS_OF_DATE,
        **fast_classifiers,
    )
    assert get_recomputed_stages(study.run(stop_after=PROFILES)) == [IMPACT, PROFILES]

    # Simulate an interrupted write, which leaves data files but no committed version.
    spark.range(3).write.parquet(f"{location}/{CAPPED}/v000001/data")
    assert get_recomputed_stages(study.run()) == [
        CAPPED,
        MODEL_TABLE,
        BOOSTED,
        LOGISTIC,
    ]
    assert get_recomputed_stages(study.run()) == []
    for stage in (IMPACT, PROFILES, CAPPED, MODEL_TABLE):
        assert_matches_reference_query(study.result(stage).load(), data_dir, stage)

    assert get_recomputed_stages(study.run(force=[LOGISTIC])) == [LOGISTIC]
    assert get_recomputed_stages(replace(study, grid={"max_depth": (1, 2)}).run()) == [
        BOOSTED
    ]
    with fail_after_next_write(), pytest.raises(OSError, match="power cut"):
        study.run(force=[IMPACT])
    assert get_recomputed_stages(study.run(stop_after=MODEL_TABLE)) == [
        CAPPED,
        MODEL_TABLE,
    ]
    assert get_recomputed_stages(
        replace(study, threshold=1.0).run(stop_after=MODEL_TABLE)
    ) == [MODEL_TABLE]
    with pytest.raises(ValueError, match="Unknown stages"):
        study.run(force=["everything"])


def test_cli_lists_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_cli_runs_import_study_and_query_end_to_end(spark, tmp_path, capsys):
    data_dir = get_data_dir("sf0.001")
    raw_files = restore_files(
        read_table(spark, data_dir, "feed_lines"), str(tmp_path / "raw")
    )
    source_args = [
        f"--{feed}={raw_files.folders[feed]}"
        for feed in ("portfolio", "profile", "transcript")
    ]

    main(["import", *source_args, f"--output={tmp_path}/data"])
    main(
        [
            "study",
            f"--data={tmp_path}/data",
            f"--output={tmp_path}/study",
            "--rounds=2",
            "--as-of=2024-01-31",
        ]
    )
    assert LOGISTIC in capsys.readouterr().out
    assert_matches_reference_query(
        TableStore(spark, f"{tmp_path}/study/{IMPACT}").load(),
        data_dir,
        "lift_from_files",
    )

    main(
        [
            "query",
            "offer_impact",
            f"--data={tmp_path}/data",
            f"--output={tmp_path}/result",
        ]
    )
    assert_matches_reference_query(
        spark.read.parquet(f"{tmp_path}/result"), data_dir, "lift_from_files"
    )
