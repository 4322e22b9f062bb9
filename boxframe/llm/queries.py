"""Queries that run the corpus operators with production parameters, each of the form `query(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
)

from boxframe.frames import materialize, materialize_as_parquet
from boxframe.llm import (
    byte_pairs,
    packing,
    quality,
    quality_rules,
    search,
    secret_scans,
    vector_codes,
    warc,
)
from boxframe.llm.minhash import SimilaritySettings
from boxframe.llm.near_duplicates import find_near_duplicate_groups
from boxframe.llm.passages import remove_repeated_passages
from boxframe.llm.prefix_trie import build_prefix_trie, with_end_digests
from boxframe.llm.secret_examples import generate_synthetic_findings
from boxframe.llm.token_counts import with_token_count
from boxframe.llm.vocabularies import vocabulary_path
from boxframe.session import new_work_folder
from boxframe.sources.tables import read_table, repartition_to_cores

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Grades: 0 = low quality and toxic, 1 = low quality, 2 = high quality but toxic, 3 = clean.
CLEAN_GRADE = 3


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the training sequence length."""
    counts = with_token_count(
        read_texts(spark, data_dir), vocabulary_path("word_bpe_49k.json")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    over_limit = col("n_tokens") > SEQUENCE_TOKENS
    return counts.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, and add a checksum to each chunk."""
    chunks = packing.tokenize_and_chunk(
        docs, vocabulary_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after best-fit packing of the corpus into training sequences."""
    return packing.pack_best_fit(
        build_training_chunks(read_texts(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    round_tripped = byte_pairs.round_trip(
        read_texts(spark, data_dir), vocabulary_path("byte_bpe_50k.tiktoken")
    )
    return round_tripped.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_secret_model(docs: DataFrame) -> secret_scans.SecretFilter:
    """Fit the false-positive filter on synthetic findings, for a corpus that has no reviewed findings."""
    return secret_scans.fit_secret_filter(
        generate_synthetic_findings(docs, path="source")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials and return the findings with the redacted text."""
    docs = repartition_to_cores(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    scanned = secret_scans.scan_secrets(docs, fit_secret_model(docs), path="source")
    return scanned.select(
        "doc_id",
        "n_candidates",
        size("secrets").alias("n_secrets"),
        "secrets",
        "redacted_text",
    )


def fit_grade_model(spark: SparkSession, data_dir: str) -> quality.OrdinalModel:
    """Fit the quality model on the labelled documents, skipping those missing the `quality` or `toxic` label."""
    ratings = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "2 * quality + 1 - toxic AS grade"
    )
    return quality.fit_quality_model(
        read_texts(spark, data_dir), ratings, n_grades=CLEAN_GRADE + 1
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and `keep` flag."""
    return quality.with_quality(
        read_texts(spark, data_dir), fit_grade_model(spark, data_dir), CLEAN_GRADE
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed spans."""
    return remove_repeated_passages(read_texts(spark, data_dir), min_words=50)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then summarise each page from the archives alone."""
    archive_dir = new_work_folder(spark, "archives")
    warc.write_archives(
        repartition_to_cores(read_table(spark, data_dir, "pages")),
        archive_dir,
        min_revisit_bytes=0,
    )
    summary = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": warc.payload_digest("payload"),
    }
    records = materialize(
        warc.read_archives(spark, archive_dir)
        .withColumns(summary)
        .drop("headers", "payload", "url")
    )
    return warc.resolve_revisits(records, list(summary)).select(
        "page_id", *summary, "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, by inner product of the quantized vectors."""
    embeddings = repartition_to_cores(read_table(spark, data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", 64).alias("vector")
    )
    return search.top_k_search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85, and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_texts(spark, data_dir), SimilaritySettings(percent=85)
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantize each embedding to an 8-byte code, and report the quantization error per vector and per label."""
    embeddings = repartition_to_cores(read_table(spark, data_dir, "embeddings"))
    vectors = materialize_as_parquet(
        embeddings.select(
            "vec_id", "label", search.quantize("embedding", 4096).alias("vector")
        )
    )
    codebooks = vector_codes.fit_codebooks(vectors, n_parts=8, n_entries=16, n_rounds=6)
    encoded = materialize_as_parquet(
        vector_codes.encode_vectors(vectors, codebooks).drop("vector")
    )
    code = lower(F.hex("code")).alias("code")
    digest = lit(codebooks.sha256).alias("codebooks_sha256")
    with_label_error = vector_codes.with_group_error(encoded, "label", "label_error")
    return with_label_error.select("vec_id", code, "error", "label_error", digest)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, removed boilerplate lines (detected per source) and quality rule flags."""
    docs = repartition_to_cores(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    result_cols = [
        "base_failed",
        "kept",
        "removed_lines",
        "n_removed_words",
        "is_depleted",
    ]
    return quality_rules.apply_quality_rules(docs, host="source").select(
        "doc_id", *quality_rules.TEXT_METRICS, *result_cols
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with its conversations and the words saved by prefix sharing."""
    return with_end_digests(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )
