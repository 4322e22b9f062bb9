import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import lit, parse_url

from boxframe.frames import create_local_dataframe
from boxframe.llm import queries
from boxframe.llm.quality_rules import (
    TEXT_METRICS,
    QualityRules,
    apply_quality_rules,
    removed_line_report,
    select_by_rules,
    with_text_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import physical_plan, collect_sorted_rows

VERDICT_COLUMNS = [
    "base_failed",
    "kept",
    "removed_lines",
    "n_removed_words",
    "is_depleted",
]


def reference_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_metrics(text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_verdicts(rows, rules=QualityRules()):
    """Yield the ID, text metrics, verdict columns and cleaned text for each (doc_id, text, host) row."""

    def normalize_lines(text):
        return [
            tuple(reference_words(re.sub("[0-9]+", "0", line.lower())))
            for line in (text or "").split("\n")
        ]

    docs_by_host = defaultdict(set)
    docs_by_host_line = defaultdict(set)
    for doc_id, text, host in rows:
        doc_key = (text or "") if doc_id is None else doc_id
        docs_by_host[host].add(doc_key)
        for line in filter(None, normalize_lines(text)):
            docs_by_host_line[host, line].add(doc_key)

    def is_frequent(host, line):
        n_docs = len(docs_by_host_line[host, line])
        exceeds_percent_limit = (
            n_docs >= rules.min_line_documents
            and 100 * n_docs > rules.max_line_percent * len(docs_by_host[host])
        )
        return n_docs > rules.max_line_documents or exceeds_percent_limit

    for doc_id, text, host in rows:
        n_words, *_, n_repeated = metrics = reference_metrics(text)
        removed_lines = {
            n: len(line)
            for n, line in enumerate(normalize_lines(text))
            if is_frequent(host, line)
        }
        n_removed_words = sum(removed_lines.values())
        base_failed = (
            n_words < rules.min_words
            or 100 * n_repeated > rules.max_repeat_percent * n_words
        )
        is_depleted = 100 * n_removed_words > rules.max_removed_percent * n_words
        is_depleted |= (
            n_removed_words > 0 and n_words - n_removed_words < rules.min_words_left
        )
        clean_text = text and "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed_lines
        )
        yield doc_id, *metrics, base_failed, not base_failed and not is_depleted, tuple(
            removed_lines
        ), n_removed_words, is_depleted, clean_text


def make_site_documents_df(spark, rows):
    return create_local_dataframe(
        spark, list(rows), "doc_id bigint, text string, site string"
    ).repartition(3)


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\n\n\n \n \nx \nx\r\n<a>|#",
        "go " * 200_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "é\n", "\n", "$\t"], k=rng.randrange(120)))
        for _ in range(60)
    ]
    texts.append(generate_text(2, 150_000))
    metrics_df = with_text_metrics(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(metrics_df, "doc_id", *TEXT_METRICS) == [
        (n, *reference_metrics(text)) for n, text in enumerate(texts)
    ]


def test_texts_exactly_at_base_thresholds_pass(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["a"] * 25,
        unique_words[:25] + ["a"] * 26,
    ]
    metrics_df = with_text_metrics(documents(spark, enumerate(map(" ".join, texts))))
    assert collect_sorted_rows(metrics_df, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_removes_footer_only_when_frequent_within_host(spark):
    def make_page(doc_id, site, footer):
        return doc_id, generate_text(doc_id, 60) + footer, site

    rows = [
        make_page(n, "busy", f"\n  Page {n} OF\t99 " if n < 11 else "")
        for n in range(100)
    ]
    rows += [
        make_page(n, "at limit", "\npage 1 of 2" if n < 110 else "")
        for n in range(100, 200)
    ]
    rows += [
        make_page(n, "small", "\npage 1 of 2" if n < 203 else "")
        for n in range(200, 209)
    ]
    rows += [
        make_page(n, "at share", "\npage 1 of 2" if n < 303 else "")
        for n in range(300, 310)
    ]
    rows += [make_page(400, "one document", "\npage 1 of 2" * 5)] * 20
    cleaned_df = apply_quality_rules(make_site_documents_df(spark, rows), "site").where(
        "n_removed_words > 0"
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "clean_text", "kept") == [
        (n, generate_text(n, 60), True) for n in [*range(11), 200, 201, 202]
    ]


def test_verdicts_match_reference_on_edge_cases(spark, either_plan):
    rng = random.Random(3)
    rules = QualityRules(min_words=12, max_line_documents=6, min_words_left=8)
    shared_lines = [generate_text(n, rng.randint(1, 9)) for n in range(25)] + [
        "",
        " ",
        "SAME 12",
        "same  7\r",
    ]

    def generate_line():
        return (
            rng.choice(shared_lines)
            if rng.random() < 0.6
            else generate_text(rng.getrandbits(30), 7)
        )

    rows = [
        (
            rng.choice([n, n, n // 2, None]),
            "\n".join(generate_line() for _ in range(rng.randint(1, 7))),
            site,
        )
        for n, site in enumerate(
            rng.choices(["hot", "hot", "hot", "other", "", None], k=200)
        )
    ]
    rows += [
        *rows[:9],
        *((900 + n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows.append((999, "\n".join(generate_line() for _ in range(30_000)), "hot"))
    docs_df = with_extra_columns(
        make_site_documents_df(spark, rows),
        "kept",
        "identity",
        "counted",
        "found",
        "host",
        "line",
        "lane",
    )
    verdicts_df = apply_quality_rules(docs_df, "site", rules)
    expected = list(reference_verdicts(rows, rules))
    assert Counter(
        collect_sorted_rows(
            verdicts_df, "doc_id", *TEXT_METRICS, *VERDICT_COLUMNS, "clean_text"
        )
    ) == Counter(expected)
    assert set(collect_sorted_rows(verdicts_df, "identity", "counted", "found")) == {
        ("identity", "counted", "found")
    }
    assert {(kept, is_depleted) for *_, kept, _, _, is_depleted, _ in expected} == {
        (1, 0),
        (0, 0),
        (0, 1),
    }


def test_select_by_rules_preserves_columns_and_accepts_host_expression(spark):
    boilerplate = generate_text(99, 40)
    rows = [
        (
            n,
            f"{boilerplate}\n{generate_text(n, 20 if n < 2 else 60)}",
            f"https://example.org/{n}",
        )
        for n in range(12)
    ]
    docs_df = with_extra_columns(make_site_documents_df(spark, rows), "kept")
    selected_df = select_by_rules(docs_df, parse_url("site", lit("HOST")))
    assert selected_df.columns == docs_df.columns
    assert collect_sorted_rows(selected_df, "doc_id", "text", "kept") == [
        (n, generate_text(n, 60), "kept") for n in range(2, 12)
    ]


def test_removed_line_report_groups_by_host_and_normalized_line(spark):
    rows = [
        (n, f"{generate_text(n, 9)}\nPage {n}  of 9", site)
        for n in range(3)
        for site in ("a", None)
    ]
    rows += [(3, "PAGE 12 OF 99\nown words\npage 1 of 2", "a")] * 2 + [
        (4, None, "a"),
        (5, "page 1 of 2", "b"),
    ]
    verdicts_df = apply_quality_rules(
        with_extra_columns(
            make_site_documents_df(spark, rows), "host", "line", "example"
        ),
        "site",
    )
    expected = [
        (None, "page 0 of 0", "Page 0  of 9", 3),
        ("a", "page 0 of 0", "PAGE 12 OF 99", 7),
    ]
    assert collect_sorted_rows(removed_line_report(verdicts_df, "site")) == expected


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_site_documents_df(spark, []), "site").count() == 0


def test_rule_verdicts_query_matches_reference_without_python_udfs(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    verdicts_df = queries.rule_verdicts(spark, sample_dir)
    expected = reference_verdicts([tuple(row.values()) for row in table.to_pylist()])
    assert collect_sorted_rows(verdicts_df) == sorted(row[:-1] for row in expected)
    assert not re.search("Python|Arrow|Pandas|RDD", physical_plan(verdicts_df))
