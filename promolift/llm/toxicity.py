"""Score document toxicity by matching clauses against a verbal-attack grammar, with a lexicon learned from labels."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    left,
    length,
    lit,
    ln,
    lower,
    regexp_extract_all,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from promolift.functions.bits import uniform
from promolift.llm.grammar import (
    ABUSIVE_WORDS,
    CLASS_BY_WORD,
    STEM_LENGTHS,
    STEM_MARK,
    AttackGrammar,
    Term,
    candidate_stems,
)
from promolift.llm.text import text_or_empty
from promolift.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
BACKGROUND_SCORE = 0.01

# A new term needs this fraction of its mentions in toxic texts, and a likelihood ratio of 1e7 against chance.
MIN_PRECISION = 0.7
MIN_EVIDENCE = math.log(1e7)
# A term is unambiguously abusive (``plain``) if at most this fraction of its mentions is non-toxic.
MAX_HARMLESS_SHARE = 0.03
# Cap term weights so that negation and reported speech can always outweigh a single word.
MAX_TERM_WEIGHT = 2.0
# A prefix qualifies as a stem only if it is followed by at least this many distinct characters.
MIN_STEM_BRANCHES = 3

_CLAUSE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "plain": pa.bool_(),
        "probability": pa.float64(),
    }
)
_TOXICITY_TYPE = pa.struct(
    {"score": pa.float64(), "n_doubtful": pa.int64(), "clauses": pa.list_(_CLAUSE_TYPE)}
)


class ToxicityModel(NamedTuple):
    """A lexicon, plus coefficients for scoring ambiguous attacks, whose term also has harmless uses.

    Ambiguous clauses occur in any long text, but far more often in toxic ones. Modeling both rates as
    Poisson, a text's log-odds are a prior, plus a weight per clause, minus a penalty per character.
    The coefficients are fitted only on the texts they have to classify: those with no unambiguous attack.
    """

    lexicon: Mapping[str, Term]
    prior: float = 0.0
    per_clause: float = 0.0
    per_character: float = 0.0


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct: ``score`` (0 to 1), matched ``clauses``, and ``n_doubtful`` distinct ambiguous ones.

    The score is the probability that at least one likely, unambiguous attack is real, regardless of text length,
    or the model's probability from the ambiguous clauses if that is higher. Unlikely clauses do not accumulate.

    Each row is scored independently on its full text, without a shuffle, so ids may be null or duplicated.
    Null and empty texts get the background score. An existing ``toxicity`` column is replaced, other columns
    are preserved, and empty input produces empty output. ``ToxicityModel({})`` uses only the built-in words.
    """
    return documents.withColumn("toxicity", _score_toxicity(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that ``with_toxicity`` scores below the threshold, unchanged. Empty input produces empty output."""
    return documents.where(_score_toxicity(model).score < threshold)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit a model of the words and stems that predict toxicity, given ``labels`` (doc_id, toxic).

    At most ``max_examples`` labelled ids are sampled by hash, and every term with enough evidence is
    added to the lexicon. Built-in abusive words are reweighted from the same counts.
    Label rows containing a null are ignored, and an id with conflicting labels is treated as toxic.
    With no examples, the model uses only the built-in words.
    """
    examples = _sample_labelled_texts(documents, labels, max_examples)
    lexicon = _build_lexicon(_collect_candidate_terms(examples))
    if all(term.plain for term in lexicon.values()):
        return ToxicityModel(lexicon)

    def count_and_rate(label: bool) -> Column:
        is_undecided = (col("toxic") == label) & (
            col("toxicity.score") < TOXICITY_THRESHOLD
        )

        def smoothed_sum(value: Column) -> Column:
            return zeroifnull(F.sum(when(is_undecided, value))) + 1

        return struct(
            smoothed_sum(lit(1)),
            smoothed_sum(col("toxicity.n_doubtful")) / smoothed_sum(length("text")),
        )

    scored = with_toxicity(examples, ToxicityModel(lexicon, prior=-math.inf))
    (n_toxic, toxic_rate), (n_clean, clean_rate) = scored.agg(
        count_and_rate(True), count_and_rate(False)
    ).first()
    per_clause = math.log(toxic_rate / clean_rate)
    per_character = toxic_rate - clean_rate
    return ToxicityModel(
        lexicon, math.log(n_toxic / n_clean), per_clause, per_character
    )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    per_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = uniform(0, "doc_id")
    # Pre-filter, or every task would send a full-size sample to the single task that applies the global limit.
    sample = (
        per_id.where(sample_key * per_id.count() < 2 * max_examples)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return materialize(
        texts.join(broadcast(sample), "doc_id").drop("doc_id"), "labelled_texts"
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """For each word, count the toxic and clean texts containing it, and its distinct preceding words in toxic texts.

    These contexts are used as evidence because duplicates of a toxic text add mentions but no new contexts.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    texts = examples.select(
        "toxic",
        when(col("toxic"), xxhash64("text")).alias("text"),
        words.alias("words"),
    )
    mentions = texts.select(
        "toxic", "text", explode(array_distinct("words")).alias("term")
    ).groupBy("term")
    bigrams = arrays_zip(
        col("words").alias("term"), array_prepend("words", "").alias("previous")
    )
    contexts = (
        texts.where("toxic")
        .select(inline(bigrams))
        .where("term != previous")
        .groupBy("term")
    )
    return (
        mentions.agg(
            count_if("toxic").alias("toxic"),
            count_if(~col("toxic")).alias("clean"),
            F.min("text").alias("first_text"),
            F.max("text").alias("last_text"),
        )
        .join(
            contexts.agg(count_distinct("previous").alias("contexts")), "term", "left"
        )
        .fillna({"contexts": 0})
    )


def _stem_counts(word_counts: DataFrame) -> DataFrame:
    """Aggregate the word counts by stem, so that word forms unseen in training can still be matched."""
    exploded = word_counts.withColumn("cut", explode(lit(list(STEM_LENGTHS)))).where(
        length("term") > col("cut")
    )
    next_char = when(col("toxic") > 0, substring("term", col("cut") + 1, 1))
    stems = exploded.groupBy(
        concat(left("term", "cut"), lit(STEM_MARK)).alias("stem")
    ).agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean", "contexts")),
        F.min("first_text").alias("first_text"),
        F.max("last_text").alias("last_text"),
        count_distinct(next_char).alias("branches"),
    )
    return (
        stems.where(col("branches") >= MIN_STEM_BRANCHES)
        .drop("branches")
        .withColumnRenamed("stem", "term")
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's counts against the null hypothesis of the toxic base rate."""
    toxic = least("toxic", "contexts")
    clean = col("clean")
    return sum(
        when(
            count > 0, count * ln(count / ((toxic + clean) * expected_rate))
        ).otherwise(0.0)
        for count, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )


def _collect_candidate_terms(examples: DataFrame) -> list[Row]:
    word_counts = materialize(_word_counts(examples), "labelled_words")
    n_toxic, n_clean = (
        count or 0 for count in word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)

    independent_mentions = least("toxic", "contexts")
    is_built_in = col("term").isin(ABUSIVE_WORDS)
    is_predictive = (
        ~col("term").isin(list(CLASS_BY_WORD))
        & (col("first_text") < col("last_text"))
        & (
            independent_mentions
            >= max(MIN_PRECISION, base_rate) * (independent_mentions + col("clean"))
        )
        & (col("evidence") >= MIN_EVIDENCE)
    )
    terms = word_counts.unionByName(_stem_counts(word_counts)).withColumn(
        "evidence", _log_likelihood_ratio(base_rate)
    )
    return (
        terms.where(is_built_in | is_predictive)
        .select("term", "toxic", "clean")
        .collect()
    )


def _build_lexicon(candidates: Sequence[Row]) -> dict[str, Term]:
    """Compute term weights, skipping stems that add more clean than toxic mentions beyond what longer terms cover."""
    lexicon, covered = {}, defaultdict(int)
    for term, toxic, clean in sorted(
        candidates, key=lambda row: (row.term.endswith(STEM_MARK), -len(row.term))
    ):
        net_gain = toxic - clean - covered[term]
        if net_gain >= 0 or not term.endswith(STEM_MARK):
            pseudocount = 0.0 if term in CLASS_BY_WORD else 0.5
            is_unambiguous = clean + pseudocount <= MAX_HARMLESS_SHARE * (toxic + clean)
            lexicon[term] = Term(
                is_unambiguous,
                min(math.log((toxic + 0.5) / (clean + 0.5)), MAX_TERM_WEIGHT),
            )
            for stem in candidate_stems(term.removesuffix(STEM_MARK)):
                covered[stem] += net_gain
    return lexicon


def _rate(text: str, grammar: AttackGrammar, model: ToxicityModel) -> tuple:
    clauses = grammar.clauses(text)
    likely_clauses = [clause for clause in clauses if clause.probability > 0.5]
    n_ambiguous = len(
        {
            text[clause.start : clause.end]
            for clause in likely_clauses
            if not clause.plain
        }
    )
    log_odds = (
        model.prior + n_ambiguous * model.per_clause - len(text) * model.per_character
    )
    score = max(
        BACKGROUND_SCORE,
        *(clause.probability for clause in clauses if clause.plain),
        1
        - math.prod(
            1 - clause.probability for clause in likely_clauses if clause.plain
        ),
        (1 + math.tanh(log_odds / 2)) / 2 if n_ambiguous else 0.0,
    )
    return score, n_ambiguous, clauses


def _score_toxicity(model: ToxicityModel) -> Column:
    grammar = AttackGrammar(model.lexicon)

    @arrow_udf(from_arrow_type(_TOXICITY_TYPE))
    def parse_attacks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_rate(text.as_py() or "", grammar, model) for text in texts],
            _TOXICITY_TYPE,
        )

    return parse_attacks("text")
