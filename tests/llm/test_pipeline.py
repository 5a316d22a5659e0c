from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from promolift.llm.queries import read_corpus_table
from promolift.sources.scratch import materialize
from tests.llm.corpus import (
    make_corpus_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = generate_text(1, 40)
    original = generate_text(2, 3_000)
    # The insult is synthetic test data.
    injected_texts = [
        f"{generate_text(3, 80)}. You are an idiot.",
        original,
        f"{original} again",
        original,
        f"{generate_text(4, 80)} {benchmark_item}",
    ]
    clean_rows = make_document_rows(
        [generate_text(seed, 100) for seed in range(10, 40)], "news", first_id=10
    )
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=make_document_rows(injected_texts)
        + clean_rows
        + make_edge_case_rows(),
        benchmark=[(1, benchmark_item)],
    )

    stage_dfs = [
        with_conflicting_columns(read_corpus_table(spark, corpus_dir, "documents"))
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))
    raw, non_toxic, deduplicated, decontaminated, mixed, _ = (
        Counter(row[0] for row in df.collect()) for df in stage_dfs
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert raw - non_toxic == {0: 1}
    assert non_toxic - deduplicated == {2: 1, 3: 1, 902: 1, 903: 1, 906: 1}
    assert deduplicated - decontaminated == {4: 1}
    assert mixed.keys() <= decontaminated.keys() and {
        mixed[row[0]] for row in clean_rows
    } == {3}
    assert_rows_equal(stage_dfs[-1].drop("shard", "slot"), stage_dfs[-2])
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert result_df.select("shard", "slot").distinct().count() == mixed.total()
    assert_rows_equal(result_df, stage_dfs[-1])


def test_sharding_spaces_out_repeats_and_keeps_source_proportions_per_window(spark):
    seeds_by_source = {
        "a": range(600),
        "b": range(600, 1_200),
        "c": range(1_200, 2_400),
    }
    rows = [
        (seed, generate_text(seed, 400), "en", source, 1)
        for source, seeds in seeds_by_source.items()
        for seed in seeds
    ]
    mixed_df = materialize(
        corpus_pipeline.mix_sources(spark, make_corpus_df(spark, rows), ""), "mixing"
    )
    sharded_pdf = (
        corpus_pipeline.deal_into_shards(spark, mixed_df, "")
        .drop("text")
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    assert sharded_pdf.groupby("doc_id").shard.nunique().max() == 1
    assert (sharded_pdf.slot == sharded_pdf.groupby("shard").cumcount()).all()
    assert (
        sum(prev_id == next_id for prev_id, next_id in pairwise(sharded_pdf.doc_id))
        < 10
        and sharded_pdf.doc_id.duplicated().sum() == 900
    )
    for _, window_pdf in sharded_pdf.groupby(sharded_pdf.slot // 30):
        proportions = window_pdf.source.value_counts(normalize=True).to_dict()
        assert len(window_pdf) < 100 or proportions == pytest.approx(
            {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8}, abs=0.03
        )


def test_sharding_assigns_unique_slots_to_unmixed_edge_case_rows(spark):
    documents_df = with_conflicting_columns(
        make_corpus_df(spark, make_edge_case_rows() * 5)
    )
    sharded_rows = corpus_pipeline.deal_into_shards(spark, documents_df, "").collect()
    assert_rows_equal([row[:-2] for row in sharded_rows], documents_df)
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents=[])
        ).collect()
        == []
    )
