"""Words and lines of a text as built-in expressions. A null text is an empty one."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    replace,
    size,
    split,
    transform,
)

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_into_words(text: Column | str) -> Column:
    """The matches of `WORD`. On whole texts, splitting at one plain character is faster than the pattern."""
    spaced = null_to_empty(text)
    for separator in "\t\n\v\f\r":
        spaced = replace(spaced, lit(separator), lit(" "))
    return array_remove(split(spaced, " "), "")


def count_words(text: Column | str) -> Column:
    return size(split_into_words(text)).cast("bigint")


def split_into_lines(text: Column | str) -> Column:
    """The pieces between line feeds, so that joining them with line feeds gives the text again."""
    return split(null_to_empty(text), "\n")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once per row, however often `use` or a lambda inside it looks at it."""
    return transform(array(value), lambda bound: use(bound))[0]
