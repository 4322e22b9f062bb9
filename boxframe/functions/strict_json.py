"""Strict JSON parsing that rejects malformed input Spark would otherwise accept."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse `text`, returning null unless it is exactly one valid JSON value matching `data_type`.

    By default, `from_json` ignores trailing content and coerces an object to a single-element array.
    Wrapping the input in an envelope object prevents both.
    """
    wrapped_json = concat(lit('{"items":['), text, lit('],"closed":true}'))
    envelope = from_json(
        wrapped_json,
        f"items ARRAY<{data_type}>, closed BOOLEAN, misfit STRING",
        _OPTIONS,
    )

    def extract_value(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"] & parsed["misfit"].isNull() & (size(parsed["items"]) == 1)
        )
        return when(is_valid, get(parsed["items"], 0))

    # Binding the envelope to a lambda variable lets `extract_value` reference it repeatedly without reparsing.
    return transform(array(envelope), extract_value)[0]


def parse_json_elements(json_strings: Column, data_type: str) -> Column:
    """Parse each JSON string in an array independently, so an invalid element does not affect the others."""
    return transform(json_strings, lambda text: parse_json_strict(text, data_type))
