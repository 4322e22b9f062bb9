"""Rule-based quality filtering: text metrics and per-host boilerplate line removal.

Boilerplate such as menus, footers and notices appears in many documents from the same host. Each line is normalised
and hashed, distinct documents are counted per host and hash, and lines above the thresholds are removed. Documents
that lose too much text are rejected as depleted. The counts shuffle only hashes, and everything runs in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from boxframe.frames import materialize_as_parquet
from boxframe.llm.text_columns import (
    WORD,
    count_words,
    let,
    split_into_lines,
    null_to_empty,
    split_into_words,
)
from boxframe.operators.joins import join_lookup
from boxframe.schemas import require_columns, unique_column_name

SYMBOLS = "[#*$%&|<>]"
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    """Texts with fewer words fail the base rules."""
    max_repeat_percent: int = 50
    """Texts with a higher percentage of their words in repeated trigrams fail the base rules."""
    max_line_documents: int = 10
    """Lines that appear in more than this many of a host's documents are removed from all of them."""
    max_line_percent: int = 30
    """Lines in a higher percentage of a host's documents are removed if they appear in `min_line_documents` or more."""
    min_line_documents: int = 3
    max_removed_percent: int = 50
    """Documents that lose a higher percentage of their words are flagged as depleted."""
    min_words_left: int = 25
    """Documents that lose any line and have fewer words remaining are flagged as depleted."""


def apply_quality_rules(
    docs: DataFrame, host: Column | str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `with_text_metrics` and `remove_frequent_lines` columns, plus `kept` (neither failed nor depleted).

    Documents that fail the base rules still count towards line frequencies.
    """
    flagged = remove_frequent_lines(with_text_metrics(docs, rules), host, rules)
    return flagged.withColumn("kept", ~col("base_failed") & ~col("is_depleted"))


def select_by_rules(
    docs: DataFrame, host: Column | str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the rules, with their input columns and frequent lines removed from `text`."""
    row = struct("*").alias("row")
    flagged = apply_quality_rules(
        docs.select("doc_id", "text", _to_column(host).alias("host"), row),
        "host",
        rules,
    )
    return (
        flagged.where("kept")
        .select(col("row").withField("text", col("clean_text")).alias("row"))
        .select("row.*")
    )


def with_text_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `TEXT_METRICS` of the full `text`, plus `base_failed`. Null or empty texts get zeros and fail.

    `word_chars` counts code points in words, `n_symbols` matches of `SYMBOLS`, `n_dup_lines` lines that contain a word
    and duplicate an earlier line, and `n_repeat_words` words in any trigram that occurs more than once in the text.
    """

    def compute_word_metrics(words: Column) -> Column:
        sizes = size(words).alias("n_words"), length(array_join(words, "")).alias(
            "word_chars"
        )
        return struct(*sizes, _count_repeated_words(words).alias("n_repeat_words"))

    lines_with_words = F.filter(split_into_lines("text"), lambda line: line.rlike(WORD))
    word_metrics_col = unique_column_name(docs, "counted")
    metrics = {name: col(word_metrics_col)[name] for name in TEXT_METRICS} | {
        "n_symbols": regexp_count(null_to_empty("text"), lit(SYMBOLS)),
        "n_dup_lines": let(
            lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
        ),
    }
    n_words = col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return (
        docs.withColumn(
            word_metrics_col, let(split_into_words("text"), compute_word_metrics)
        )
        .withColumns({name: value.cast("bigint") for name, value in metrics.items()})
        .withColumn("base_failed", failed)
        .drop(word_metrics_col)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Packed (hash, start) keys find candidates; only those are compared as text."""

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    n_ngrams = greatest(size(words) - (_WINDOW_WORDS - 1), lit(0))
    starts = F.slice(sequence(lit(0), n_ngrams), 1, n_ngrams)
    packed_keys = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = _filter_to_duplicate_keys(
        packed_keys, lambda packed_key: shiftright(packed_key, 32)
    )
    repeat_starts = _filter_to_duplicate_keys(
        transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )["start"]
    word_positions = flatten(
        transform(
            repeat_starts, lambda start: sequence(start, start + (_WINDOW_WORDS - 1))
        )
    )
    return size(array_distinct(word_positions))


def _filter_to_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep values with a duplicate `key`. The key must be a prefix of the value so that duplicates sort together."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            return (key(value) == key(get(sorted_values, i - 1))) | (
                key(value) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return let(sort_array(values), filter_sorted)


def remove_frequent_lines(
    docs: DataFrame, host: Column | str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `clean_text` (frequent lines removed), `removed_lines` (zero-based), `n_removed_words` and `is_depleted`.

    `host` is a column name or expression for the document's site; null hosts form one group. Lines are compared after
    lowercasing, replacing each number with 0 and normalising whitespace. Lines exactly at a maximum or with no words
    are kept. Rows with the same `doc_id` count as one document, as do rows with a null `doc_id` and the same text.
    Null texts stay null, no rows are dropped or added, and empty input gives empty output.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    host = _to_column(host)
    join_key = struct(
        "doc_id", xxhash64(host, lit(0), null_to_empty("text")).alias("content")
    )
    hashed = docs.select(
        join_key.alias("identity"),
        xxhash64(host).alias("host"),
        _hash_lines().alias("lines"),
    )
    hashed = materialize_as_parquet(hashed)
    lines = hashed.select("identity", "host", inline("lines"))
    removed_lines = (
        join_lookup(
            lines, _find_frequent_lines(hashed, rules), ["host", "line"], "left_semi"
        )
        .groupBy("identity")
        .agg(sort_array(collect_set(struct("line_no", "n_words"))))
    )

    key_col, n_words_col, removed_col = (
        unique_column_name(docs, name) for name in ("identity", "counted", "found")
    )
    keyed = docs.withColumns({key_col: join_key, n_words_col: count_words("text")})
    n_words = col(n_words_col)
    n_removed = col("n_removed_words")
    is_depleted = (100 * n_removed > rules.max_removed_percent * n_words) | (
        (n_removed > 0) & (n_words - n_removed < rules.min_words_left)
    )
    removed_word_count = aggregate(
        col(removed_col)["n_words"], lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return (
        keyed.join(removed_lines.toDF(key_col, removed_col), key_col, "left")
        .withColumn("removed_lines", coalesce(col(removed_col)["line_no"], array()))
        .withColumn("n_removed_words", coalesce(removed_word_count, lit(0)))
        .withColumns(
            {
                "is_depleted": is_depleted,
                "clean_text": _remove_lines(col("removed_lines")),
            }
        )
        .drop(key_col, n_words_col, removed_col)
    )


def removed_line_report(flagged: DataFrame, host: Column | str) -> DataFrame:
    """Report what `remove_frequent_lines` removed, for reviewing thresholds: one row per `host` and normalised `line`.

    `example` is the first original line in code point order. `n_removed` counts every occurrence, including repeats
    within a text and duplicate rows. Null and empty texts have no removed lines, so they produce no rows.
    """
    require_columns(flagged, ["text", "removed_lines"], "judged documents")
    removed_lines = let(
        split_into_lines("text"),
        lambda lines: transform("removed_lines", lambda line_no: lines[line_no]),
    )
    examples = (
        flagged.where("size(removed_lines) > 0")
        .select(_to_column(host), explode(removed_lines))
        .toDF("host", "example")
    )
    line = array_join(split_into_words(_normalise_text("example")), " ").alias("line")
    return examples.groupBy("host", line).agg(
        F.min("example").alias("example"), count("*").alias("n_removed")
    )


def _normalise_text(text_col: str) -> Column:
    return regexp_replace(lower(text_col), "[0-9]+", "0")


def _hash_lines() -> Column:
    """Return `line_no`, `line` (a hash) and `n_words` for each normalised line of `text` that contains a word."""

    def hash_line(line: Column, line_no: Column) -> Column:
        def build_line_struct(words: Column) -> Column:
            return struct(
                line_no.alias("line_no"),
                xxhash64(words).alias("line"),
                size(words).alias("n_words"),
            )

        return let(split_into_words(line), build_line_struct)

    return F.filter(
        transform(split_into_lines(_normalise_text("text")), hash_line),
        lambda line: line["n_words"] > 0,
    )


def _find_frequent_lines(hashed: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the (`host`, `line`) pairs above the thresholds. Deduplicating by document first spreads out hot keys."""
    doc_key = xxhash64(
        "identity.doc_id", when(isnull("identity.doc_id"), col("identity.content"))
    )
    lines = hashed.select(
        "host",
        doc_key.alias("document"),
        explode(array_distinct("lines.line")).alias("line"),
    )
    docs_per_line = lines.groupBy("host", "line").agg(
        count_distinct("document").alias("n_documents")
    )
    docs_per_host = materialize_as_parquet(
        hashed.groupBy("host").agg(count_distinct(doc_key).alias("n_in_host"))
    )
    n_documents = col("n_documents")
    exceeds_max = n_documents > rules.max_line_documents
    meets_min = n_documents >= rules.min_line_documents
    candidates = join_lookup(
        materialize_as_parquet(docs_per_line.where(exceeds_max | meets_min)),
        docs_per_host,
        ["host"],
        "inner",
    )
    is_frequent = exceeds_max | (
        100 * n_documents > rules.max_line_percent * col("n_in_host")
    )
    return materialize_as_parquet(candidates.where(is_frequent).select("host", "line"))


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(
        size(line_numbers) > 0, let(split_into_lines("text"), join_remaining_lines)
    ).otherwise(col("text"))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
