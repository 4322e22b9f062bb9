"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir). All but the last preserve their input columns, including extra ones, and keep
`n_chars` in sync with the text. See each operator for how it handles null or empty texts, null or duplicate IDs and
empty tables.

The stages use several Python workers per core, and idle workers retain batch-sized buffers. To limit memory use, stages
apply `SMALL_BATCHES` unless the caller has set a batch size. They use a cloned session, leaving the original unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from boxframe.llm import queries
from boxframe.llm.minhash import SimilaritySettings
from boxframe.llm.near_duplicates import drop_near_duplicates
from boxframe.llm.packing import pack_best_fit
from boxframe.llm.passages import drop_repeated_passages
from boxframe.llm.quality import select_by_quality
from boxframe.llm.secret_scans import redact_secrets
from boxframe.session import new_work_folder, with_session_defaults
from boxframe.sources.tables import read_table, repartition_to_cores

SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are low quality, toxic or have no words, using a model fitted on the labels in `sf_dir`."""
    docs = _with_small_batches(docs)
    return select_by_quality(
        docs, queries.fit_grade_model(docs.sparkSession, sf_dir), queries.CLEAN_GRADE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a similarity threshold of 0.8, keeping one row with the smallest ID per connected component.

    Documents with no words or a null ID are always retained.
    """
    return drop_near_duplicates(
        _with_small_batches(docs), SimilaritySettings(percent=80, shingle_words=5)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document that contains them.

    Documents that lose all their words are dropped.
    """
    return _recompute_n_chars(
        drop_repeated_passages(_with_small_batches(docs), min_words=50)
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped, and null texts remain null."""
    docs = _with_small_batches(docs)
    return _recompute_n_chars(
        redact_secrets(docs, queries.fit_secret_model(docs), path="source")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token IDs into chunks and assign each chunk a sequence and an offset.

    A null or empty text produces a single end-of-text token.
    """
    return pack_best_fit(
        queries.build_training_chunks(_with_small_batches(docs)),
        queries.SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage writes Parquet to the shared work directory for the next to read."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _with_small_batches(docs: DataFrame) -> DataFrame:
    return repartition_to_cores(with_session_defaults(docs, SMALL_BATCHES))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))
