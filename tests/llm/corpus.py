"""Small test corpora. All texts, chat turns, credentials and insults in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from promolift.llm.queries import TABLE_SCHEMAS
from promolift.sources.tables import create_small_dataframe
from tests.support import get_data_dir, get_query_plan

SAMPLE_DIR = get_data_dir("sf0.01")

# Helper column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """row row_key times member place size group slice rank count words cell root first origin language common
    identity position block source_size target matches fingerprint toxic _salt _place""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of pronounceable pseudo-words mixed with a few stop words."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmprsv" for vowel in "aeiou"]

    def generate_word(position: int) -> str:
        word = (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        return (
            word.title() if position % 11 == 0 else word + "." * (position % 11 == 10)
        )

    return " ".join(map(generate_word, range(n_words)))


def make_document_rows(
    texts: Iterable[str | None], source: str = "web", first_id: int = 0
) -> list[tuple]:
    return [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and an ID with two texts."""
    return [
        (901, None, None, None, None),
        (902, "", "en", "web", 0),
        (903, " \t\r\n\x0b\x0c", "en", "", 6),
        (None, generate_text(904, 70), "en", "web", 1),
        (None, generate_text(905, 70), None, None, 1),
        (906, generate_text(906, 70), "en", "web", 1),
        (906, generate_text(906, 70), "en", "web", 1),
        (906, generate_text(907, 70), "en", "books", 1),
        (-908, "İ ẞ 😀 naïve\u00a0中文 e\u0301 \x00 one\u2028two", "zh", "Web", 1),
        (909, generate_text(909, 60_000), "en", "books", 1),
        (910, "x" * 50_000, "en", "web", 1),
    ]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS[name])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("untouched")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def write_corpus(spark: SparkSession, data_dir, **tables: Iterable[Sequence]) -> str:
    """Write the tables to ``data_dir`` with conflicting columns added. ``labels`` and ``benchmark`` default to empty."""
    for name in tables.keys() | {"labels", "benchmark"}:
        with_conflicting_columns(
            make_corpus_df(spark, tables.get(name, []), name)
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_sample_rows(
    name: str = "documents", data_dir: str = SAMPLE_DIR
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def assert_jvm_only_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", get_query_plan(df)
    )
