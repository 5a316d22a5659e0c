"""Shared text helpers. Null text is treated as empty, and words are delimited by ASCII whitespace."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    replace,
    split,
    transform,
)

# Listed explicitly: Java regexes match listed characters in one step, but test ranges sequentially.
WHITESPACE = " \t\n\v\f\r"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words. Whitespace is normalized first, since Java splits on one character without a regex."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), WHITESPACE.strip(" "), text
    )
    return array_remove(split(normalized, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a higher-order array function."""
    return transform(array(value), lambda bound: body(bound))[0]
