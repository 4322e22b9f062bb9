import math

import pyarrow as pa

from boxframe.frames import create_local_dataframe
from boxframe.llm import fingerprints
from boxframe.llm.fingerprints import (
    N_BUCKETS,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_extra_columns,
)


def digest_by_definition(text: str | None) -> str:
    data = (text or "").encode()
    counts = [0] * N_BUCKETS
    padded = bytes(4) + data
    for end in range(len(data)):
        window = int.from_bytes(padded[end : end + 5], "little")
        for mask, multiplier in zip(
            fingerprints._TRIPLET_MASKS, fingerprints._MULTIPLIERS
        ):
            counts[
                ((window & int(mask)) + 1) * int(multiplier) % 2**64 * N_BUCKETS >> 64
            ] += 1
    quartiles = [sorted(counts)[N_BUCKETS * q // 4 - 1] for q in (1, 2, 3)]
    body = sum(
        sum(count > quartile for quartile in quartiles) << 2 * bucket
        for bucket, count in enumerate(counts)
    )
    return (
        f"{int(4 * math.log2(len(data) + 1)):02x}"
        + body.to_bytes(N_BUCKETS // 4, "little").hex()
    )


def test_digests_match_reference_regardless_of_adjacent_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 12_000), generate_text(2, 30)]
    docs = with_extra_columns(documents(spark, enumerate(texts), 1), "fingerprint")
    result = with_fingerprint(docs)
    assert result.columns == docs.columns
    assert collect_by_doc_id(result, "fingerprint") == dict(
        enumerate(map(digest_by_definition, texts))
    )


def test_suffix_of_very_long_text_affects_digest():
    prefix = "same " * 400_000
    digest_a, digest_b = fingerprints._compute_digests(
        pa.array([prefix + generate_text(1, 50), prefix + generate_text(2, 50)])
    )
    assert digest_a != digest_b


def test_similarity_decreases_as_more_text_is_edited(spark):
    text = generate_text(1, 300)
    replacement = generate_text(2, 300)
    edited_texts = [
        text[: len(text) - n] + replacement[:n] for n in (0, 100, 700, len(text))
    ]
    digests = fingerprints._compute_digests(
        pa.array([*edited_texts, "0123456789" * 900])
    ).to_pylist()
    pairs = create_local_dataframe(
        spark,
        [(digests[0], digest) for digest in [*digests, None]],
        "a string, b string",
    )
    *scores, null_scores = pairs.select(
        fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a")
    ).collect()
    scores_ab, scores_ba = zip(*scores)
    assert scores_ab == scores_ba and tuple(null_scores) == (None, None)
    assert (
        scores_ab[0] == 1
        and scores_ab[-1] >= 0
        and all(a > b for a, b in zip(scores_ab, scores_ab[1:]))
    )


def reference_similarity(digest_a: str, digest_b: str) -> float:
    (length_a, *body_a), (length_b, *body_b) = bytes.fromhex(digest_a), bytes.fromhex(
        digest_b
    )
    bucket_diffs = [
        abs((a >> shift) % 4 - (b >> shift) % 4)
        for a, b in zip(body_a, body_b)
        for shift in (0, 2, 4, 6)
    ]
    random_baseline = (
        sum(6 if abs(a - b) == 3 else abs(a - b) for a in range(4) for b in range(4))
        / 16
    )
    mean_distance = sum(6 if diff == 3 else diff for diff in bucket_diffs) / N_BUCKETS
    return (
        1
        - 0.9 * min(mean_distance / random_baseline, 1)
        - 0.1 * min(abs(length_a - length_b) / 12, 1)
    )


def test_similarity_matches_reference(spark):
    digests = [
        digest_by_definition(text)
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 300), generate_text(1, 330)]
    ]
    pairs = create_local_dataframe(
        spark, [(a, b) for a in digests for b in digests], "a string, b string"
    )
    for a, b, score in pairs.withColumn(
        "score", fingerprint_similarity("a", "b")
    ).collect():
        assert math.isclose(score, reference_similarity(a, b), abs_tol=1e-12)


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []
