import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from boxframe.frames import create_local_dataframe
from boxframe.llm.vocabularies import vocabulary_path
from boxframe.sources.tables import read_table
from tests.llm.corpus import generate_text, with_extra_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake credential for testing.
TOKEN = "5be1970c3fa24d86b07e19c5d3a8f2640b7c9e1d"


@pytest.fixture(scope="module")
def clean_texts(spark, sample_dir) -> list[str]:
    labelled_docs = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    clean_docs = labelled_docs.where(
        "quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars BETWEEN 1500 AND 3000"
    )
    return [
        row.text
        for row in clean_docs.where("text NOT LIKE '%token%'").orderBy("doc_id").take(6)
    ]


def apply_stages(spark, docs, data_dir: str, work_dir) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(work_dir / name))
        docs = spark.read.parquet(str(work_dir / name))
        results.append(docs.collect())
    return results


def test_each_stage_changes_only_targeted_rows_and_handles_edge_cases(
    spark, sample_dir, clean_texts, tmp_path
):
    first, second, third, fourth, fifth, _ = clean_texts
    passage = " ".join(first.split()[20:90])
    texts = {
        1: first,
        2: first + " again",
        3: f"{second} {passage}",
        4: f'{third} token = "{TOKEN}"',
        5: fourth.replace(" ", "$$$ "),
        6: None,
        7: "",
        None: fifth,
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (1, first)]
    ]
    docs = with_extra_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "keep",
        "variant",
        "removed_words",
        "secrets",
        "offset",
    )
    *cleaned, packed = apply_stages(spark, docs, sample_dir, tmp_path)
    assert all(
        row[5:] == tuple(docs.columns[5:]) for result in cleaned for row in result
    )

    filtered, near_deduped, passage_deduped, redacted = (
        {row.doc_id: row.text for row in result} for result in cleaned
    )
    assert filtered.keys() == {1, 2, 3, 4, None} and near_deduped.keys() == {
        1,
        3,
        4,
        None,
    }
    assert passage_deduped == near_deduped | {3: second + " "}
    assert redacted == passage_deduped | {4: f'{third} token = "[REDACTED]"'}
    assert all(row.n_chars == len(row.text) for row in cleaned[-1] if row.text)

    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    decoded = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in packed
    }
    assert len(packed) == len(cleaned[-1]) and decoded == {
        row.doc_id: row.text or "" for row in cleaned[-1]
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_arbitrary_first_column_long_texts_nulls_and_duplicates(
    spark, sample_dir, clean_texts, name
):
    texts = {
        1: clean_texts[0],
        2: clean_texts[0],
        3: generate_text(1, 120_000),
        4: None,
        5: "",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs = (
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
        .selectExpr("0 AS `a.b`", "*")
        .coalesce(1)
    )
    retained_ids = {
        row.doc_id
        for row in dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir).collect()
    }
    if name == "quality_classifier":
        assert retained_ids - {3} == {1, 2}
    else:
        assert retained_ids == set(texts) - ({2} if name.endswith("dedup") else set())
    assert not any(
        spark.conf.get(setting, None) for setting in corpus_pipeline.SMALL_BATCHES
    )


def test_all_stages_handle_empty_input(spark, sample_dir, tmp_path):
    assert (
        apply_stages(
            spark,
            create_local_dataframe(spark, [], DOCUMENT_SCHEMA),
            sample_dir,
            tmp_path,
        )
        == [[]] * 5
    )


def test_pipeline_retains_most_documents_and_packs_efficiently(
    spark, sample_dir, sample_texts
):
    chunks = corpus_pipeline.run(spark, sample_dir).collect()
    retained_texts = [sample_texts[doc_id] for doc_id in {row.doc_id for row in chunks}]
    assert (
        0.6 * len(sample_texts)
        < len(retained_texts)
        == len(set(retained_texts))
        < 0.85 * len(sample_texts)
    )
    assert sum(row.length for row in chunks) > 0.99 * 2048 * len(
        {row.sequence_id for row in chunks}
    )
    assert not any(
        spark.conf.get(setting, None) for setting in corpus_pipeline.SMALL_BATCHES
    )
