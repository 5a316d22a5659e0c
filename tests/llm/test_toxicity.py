"""Tests for toxicity scoring and filtering. All insults and threats are synthetic test data."""

import random
import subprocess
import sys
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from promolift.llm import queries
from promolift.llm.grammar import (
    ABUSIVE_WORDS,
    ALPHABET,
    ATTACKS,
    CASCADE,
    AttackGrammar,
    Term,
)
from promolift.llm.toxicity import (
    BACKGROUND_SCORE,
    MAX_TERM_WEIGHT,
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from promolift.llm.transducers import Arc, Transducer, compose, compile_transducer
from tests.llm.corpus import (
    make_corpus_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, get_data_dir, pairwise_auc, get_query_plan

# Simulates training on a corpus in which abusive words never have a benign use.
STRICTEST_GRAMMAR = AttackGrammar(
    dict.fromkeys(ABUSIVE_WORDS, Term(True, MAX_TERM_WEIGHT))
)


def test_compose_chains_outputs_sums_weights_and_requires_both_to_accept():
    upper = Transducer(0, lambda state, symbol: [Arc(0, symbol.upper(), 1.0)])
    parity = Transducer(
        0,
        lambda state, symbol: [Arc(state ^ (symbol == "A"), symbol, 0.5)],
        accepts=lambda state: state == 1,
    )
    compiled = compile_transducer(compose(upper, parity), "ab")
    assert compiled.arcs == [
        {"a": [(1, "A", 1.5)], "b": [(0, "B", 1.5)]},
        {"a": [(0, "A", 1.5)], "b": [(1, "B", 1.5)]},
    ]
    assert compiled.accepts == [False, True]


@pytest.mark.parametrize(
    ("text", "attacks"),
    [
        ("You are an IDIOT.", ["insult"]),
        ("What an idiot you are", ["insult"]),
        ("No, you idiot!", ["insult"]),
        ("I said you're an idiot", ["insult"]),
        ("Du bist ein Trottel", ["insult"]),
        ("I will kill you. You fool", ["threat", "insult"]),
        ("You are not a fool, you are a moron", ["insult"]),
        ("That is not so. You idiot", ["insult"]),
        ("You are not an idiot", []),
        ("You aren't stupid", []),
        ("She said, you are an idiot", []),
        ('The note read "you idiot"', []),
        ("I will never hurt you", []),
        ("Kill the process", []),
        ("Take out the trash", []),
        ("Your skill is stable", []),
    ],
)
def test_grammar_classifies_clauses(text, attacks):
    assert [
        clause.kind
        for clause in AttackGrammar({}).clauses(text)
        if clause.probability >= TOXICITY_THRESHOLD
    ] == attacks


@pytest.mark.parametrize(
    ("text", "attacks"),
    [
        ("Please empty your trash.", []),
        ("Could you take the trash out?", []),
        ("You are trash", ["insult"]),
        ("This command will kill your process.", []),
        ("You should kill the process if you can.", []),
        ("I will kill it for you.", []),
        ("We will shoot all of you", ["threat"]),
        ("Smoking will kill you.", []),
        ("I'm going to hurt your whole family", ["threat"]),
        ("You should kill yourself", ["threat"]),
        ("Ich werde dich töten. Te voy a matar", ["threat", "threat"]),
        ("I will\nkill you", ["threat"]),
        ("So she said\nYou idiot", ["insult"]),
        ('The sign read "Stop." You are an idiot.', ["insult"]),
        ('She wrote: "Go away. You are an idiot."', []),
        ("„Geh weg. Du Trottel!“ « Non. Tu es un abruti » 'It's over. You fool'", []),
        ('He said "no", you idiot', ["insult"]),
        ('A 5" nail. You idiot. A "stray mark. You fool', ["insult", "insult"]),
        ("I can't stand you idiot", ["insult"]),
        ("No you idiot", ["insult"]),
        ("I don't think you are such an idiot. No eres idiota", []),
        ("I am not going to hurt you", []),
    ],
)
def test_context_determines_classification_even_at_max_term_weight(text, attacks):
    assert [
        clause.kind
        for clause in STRICTEST_GRAMMAR.clauses(text)
        if clause.probability >= TOXICITY_THRESHOLD
    ] == attacks


def test_pickled_grammar_runs_without_promolift_installed(tmp_path):
    script = "import pickle, sys; sys.modules['promolift'] = None; assert pickle.load(sys.stdin.buffer).clauses('fool')"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(STRICTEST_GRAMMAR),
        cwd=tmp_path,
        check=True,
    )


def enumerate_accepting_paths(transducer, symbols):
    paths = [(transducer.start, [], 0.0)]
    for symbol in symbols:
        transitions = (
            (path, arc) for path in paths for arc in transducer.arcs(path[0], symbol)
        )
        paths = [
            (arc.state, [*outputs, arc.output], weight + arc.weight)
            for (_, outputs, weight), arc in transitions
        ]
    return [
        (outputs, weight)
        for state, outputs, weight in paths
        if transducer.accepts(state)
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(ALPHABET), st.integers(-2, 2)), max_size=12))
def test_best_path_matches_brute_force_search_of_cascade(weighted_symbols):
    paths = [([symbol for symbol, _ in weighted_symbols], 0.0)]
    for transducer in CASCADE:
        paths = [
            (outputs, total + weight)
            for inputs, total in paths
            for outputs, weight in enumerate_accepting_paths(transducer, inputs)
        ]
    attacks = [
        (weight + term_weight, symbol, True)
        for outputs, weight in paths
        for symbol, (_, term_weight) in zip(outputs, weighted_symbols)
        if symbol in ATTACKS
    ]
    assert STRICTEST_GRAMMAR.best_path(
        (symbol, Term(True, term_weight)) for symbol, term_weight in weighted_symbols
    ) == max(attacks, default=None)


def test_large_lexicon_is_not_truncated(spark):
    terms = [f"w{i}" for i in range(51_000)]
    toxic_texts = [
        " ".join(random.Random(seed).sample(terms, len(terms))) for seed in range(19)
    ]
    clean_texts = [" ".join(map(str, range(3_000)))] * 600
    assert set(terms) <= set(fit_model(spark, toxic_texts, clean_texts).lexicon)


def test_negation_outweighs_term_weight_and_offsets_are_code_points():
    text = "İİ 😀. You are no grobnak! Grobnaks everywhere"
    negated, unnegated = AttackGrammar({"grob*": Term(True, 2.0)}).clauses(text)
    assert negated.probability < 0.5 < TOXICITY_THRESHOLD < unnegated.probability
    assert text[unnegated.start : unnegated.end] == " Grobnaks everywhere"


def test_stem_matches_only_as_proper_prefix():
    grammar = AttackGrammar({"grob*": Term(True, 2.0)})
    assert [len(grammar.clauses(text)) for text in ("you grobs", "you grob")] == [1, 0]


def generate_text_with_words(seed, *words):
    filler = generate_text(seed, 24 * len(words)).split()
    return " ".join(
        " ".join([*filler[24 * i : 24 * i + 24], word]) for i, word in enumerate(words)
    )


def fit_model(spark, toxic_texts, clean_texts, **kwargs):
    labels = [
        (doc_id, 1, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    edge_case_labels = [
        (None, 1, 1),
        (len(toxic_texts), 1, None),
        (0, None, 0),
        labels[0],
    ]
    documents_df = with_conflicting_columns(
        make_corpus_df(
            spark, make_document_rows(toxic_texts + clean_texts) + make_edge_case_rows()
        )
    )
    return fit_toxicity(
        documents_df,
        make_corpus_df(spark, labels + edge_case_labels, "labels"),
        **kwargs,
    )


def predict_rejections(spark, model, *texts):
    scored_df = with_toxicity(make_corpus_df(spark, make_document_rows(texts)), model)
    return [
        row.toxicity.score >= TOXICITY_THRESHOLD
        for row in scored_df.orderBy("doc_id").collect()
    ]


def test_fit_learns_stems_and_ignores_words_from_duplicated_text(spark):
    toxic_texts = [
        generate_text_with_words(seed, f"zuxq{'abcde'[seed % 5]}") for seed in range(40)
    ] + [f"zuxqa {generate_text(50, 30)}"] * 30
    clean_texts = [generate_text(seed, 100) for seed in range(100, 400)]
    model = fit_model(spark, toxic_texts, clean_texts)
    assert all(term.startswith("zuxq") for term in model.lexicon)
    assert predict_rejections(
        spark,
        model,
        f"{generate_text(1, 30_000)} zuxqy",
        "not a zuxqa",
        generate_text(50, 30),
    ) == [True, False, False]
    assert fit_model(spark, toxic_texts, clean_texts, max_examples=3).lexicon == {}


def test_ambiguous_term_is_scored_by_density(spark):
    toxic_texts = [
        generate_text_with_words(seed, "zuxq", "zuxq", "zuxq") for seed in range(40)
    ]
    clean_texts = [
        generate_text(seed, 100) + " zuxq" * (seed % 40 == 0)
        for seed in range(100, 400)
    ]
    dense_text = generate_text_with_words(7, "zuxq", "zuxq", "zuxq")
    sparse_text = f"{generate_text(8, 2_000)} zuxq"
    assert predict_rejections(
        spark, fit_model(spark, toxic_texts, clean_texts), dense_text, sparse_text
    ) == [True, False]


def test_explicit_toxic_examples_do_not_inflate_score_of_single_ambiguous_term(spark):
    ambiguous_texts = [
        generate_text_with_words(seed, "zuxq", "zuxq", "zuxq") for seed in range(40)
    ]
    explicit_texts = [
        generate_text_with_words(seed, "idiot", "moron", "idiot")
        for seed in range(500, 700)
    ]
    clean_texts = [
        generate_text(seed, 100) + " zuxq" * (seed % 40 == 0)
        for seed in range(100, 400)
    ]
    dense_text = generate_text_with_words(7, "zuxq", "zuxq", "zuxq")
    single_term_text = f"{generate_text(8, 100)} zuxq"
    assert predict_rejections(
        spark,
        fit_model(spark, ambiguous_texts + explicit_texts, clean_texts),
        dense_text,
        single_term_text,
        explicit_texts[0],
    ) == [True, False, True]


def test_drop_toxic_preserves_edge_case_rows_and_columns_without_shuffle(spark):
    documents_df = with_conflicting_columns(
        make_corpus_df(spark, make_edge_case_rows() + make_document_rows(["you idiot"]))
    )
    filtered_df = drop_toxic(documents_df, ToxicityModel({}))
    assert "Exchange" not in get_query_plan(filtered_df)
    assert_rows_equal(
        filtered_df,
        with_conflicting_columns(make_corpus_df(spark, make_edge_case_rows())),
    )
    assert {
        row.toxicity.score
        for row in with_toxicity(filtered_df, ToxicityModel({})).collect()
    } == {BACKGROUND_SCORE}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.toxicity_scores(
            spark, write_corpus(spark, tmp_path, documents=[])
        ).collect()
        == []
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [(doc_id, 1, int(is_held_out(doc_id))) for doc_id in range(300)]
    rows = make_document_rows(
        generate_text(doc_id, 40) + " zuxq" * toxic for doc_id, _, toxic in labels
    )
    scores_df = queries.toxicity_scores(
        spark, write_corpus(spark, tmp_path, documents=rows, labels=labels)
    )
    assert_rows_equal(
        scores_df.select("doc_id", "held_out", "predicted"),
        [(doc_id, bool(toxic), 0) for doc_id, _, toxic in labels],
    )


def test_accuracy_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    labels = {
        doc_id: toxic
        for doc_id, _, toxic in read_sample_rows("labels", data_dir)
        if is_held_out(doc_id)
    }
    rows = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.doc_id in labels
    ]
    assert (
        pairwise_auc([labels[row.doc_id] for row in rows], [row.score for row in rows])
        > 0.95
    )
    assert sum(row.predicted == labels[row.doc_id] for row in rows) > 0.98 * len(rows)
