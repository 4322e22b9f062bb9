"""Synthetic training data for the secret classifier, for corpora with no manually labelled findings yet.

Random credentials and hard negatives are injected into corpus excerpts, so the classifier is trained on context from
the target corpus. None of the generated values is a real credential.
"""

import random
import string
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from boxframe.llm.samples import bounded_sample
from boxframe.llm.secret_features import find_candidates
from boxframe.operators.rowwise import map_rows

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE_64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"
_SPECIAL_CHARS = "!#$%&*+,-./;?@^_~"

# Publicly documented access token formats: prefix, alphabet and length of the random part.
_TOKEN_FORMATS = [
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _URL_SAFE, 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
    ("eyJ", _URL_SAFE + ".", 140),
]
# Key names for secret and non-secret values, and templates for key-value assignments.
_SECRET_NAMES = """
    access_key access_token api_key apiKey auth bearer client_secret credential passwd password pwd secret token
""".split()
_NON_SECRET_NAMES = """
    build checksum commit digest etag hash id integrity md5 request_id revision sha256 uuid version
""".split()
_ASSIGNMENT_TEMPLATES = [
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} = '{}'",
    '{} =      "{}"',
    "{} {}",
]
_NON_SECRET_PARAMETERS = "id list page q ref v".split()
_PLAIN_VALUES = """
    0 8080 3.14 12:30 1.4.2 100% 2024-03-01 true false null None required string utf-8 /usr/bin get()
""".split()
_MEDIA_TYPES = "image/png image/jpeg image/gif font/woff2 application/pdf".split()
_PLACEHOLDERS = """
    YOUR_API_KEY_HERE <insert-token-here> changeme ${SECRET_TOKEN} os.environ[NAME] example-password [REDACTED]
""".split()
_SETTINGS_PATHS = [".env", "config/settings.py", "deploy/values.yaml", "src/client.js"]
_NON_SECRET_PATHS = [
    "CHANGELOG.md",
    "docs/example.md",
    "package-lock.json",
    "src/client.js",
]


def generate_synthetic_findings(
    docs: DataFrame,
    path: str | None = None,
    n_excerpts: int = 2000,
    n_injected: int = 8000,
    excerpt_chars: int = 600,
) -> DataFrame:
    """Generate about `n_injected` findings (value, before, after, path, is_secret) from up to `n_excerpts` excerpts.

    Each excerpt is `excerpt_chars` characters from any offset in a text. Texts and offsets are sampled by hash, so the
    result does not depend on how `docs` is partitioned. Plain-word candidates already in the excerpts are labelled
    negative. An empty excerpt is always included to handle an empty corpus.
    """
    path_col = coalesce(col(path).cast("string"), lit("")) if path else lit("")
    start = 1 + pmod(
        xxhash64("text"), greatest(F.length("text") - excerpt_chars + 1, lit(1))
    ).cast("int")
    all_excerpts = docs.select(
        substring("text", start, excerpt_chars).alias("excerpt"), path_col.alias("path")
    ).dropna()
    empty_excerpt = docs.sparkSession.range(1, numPartitions=1).selectExpr(
        "'' AS excerpt", "'' AS path"
    )
    excerpts = (
        bounded_sample(all_excerpts, n_excerpts - 1).union(empty_excerpt).coalesce(1)
    )

    def generate_findings(rows: Iterator[tuple]) -> Iterator[tuple]:
        contexts = sorted(set(rows))
        rng = random.Random(0)
        for excerpt, doc_path in contexts:
            yield from (
                (*candidate, False)
                for _, candidate in find_candidates(excerpt, doc_path)
                if _is_word(candidate.value)
            )
        for _ in range(n_injected):
            yield from _inject_findings(*rng.choice(contexts), rng)

    return map_rows(
        excerpts,
        generate_findings,
        "value string, before string, after string, path string, is_secret boolean",
    )


def _is_word(value: str) -> bool:
    word = value.rstrip(".!?")
    return word.isalpha() and (word.isupper() or word.islower() or word.istitle())


def _inject_findings(excerpt: str, path: str, rng: random.Random) -> Iterator[tuple]:
    words = excerpt.split(" ")
    is_secret = rng.random() < 0.45
    value, phrase = (
        _generate_credential(rng)
        if is_secret
        else _generate_hard_negative(rng, [word for word in words if word.isalpha()])
    )
    if rng.random() < 0.1:
        value, phrase = value.upper(), phrase.upper()
    if rng.random() < 0.1:
        phrase = '{}: "{} {} {phrase} {}"'.format(
            *rng.choices(words, k=4), phrase=phrase
        )
    if rng.random() < 0.2:
        path = rng.choice(
            _SETTINGS_PATHS if is_secret == (rng.random() < 0.8) else _NON_SECRET_PATHS
        )
    insert_index = rng.randint(0, len(words))
    before = " ".join([*words[:insert_index], ""])
    value_start = len(before) + phrase.rindex(value)
    for start, candidate in find_candidates(
        " ".join([before + phrase, *words[insert_index:]]), path
    ):
        if start < value_start + len(value) and value_start < start + len(
            candidate.value
        ):
            is_enclosing_sentence = candidate.value.count(" ") > value.count(" ")
            yield *candidate, is_secret and not is_enclosing_sentence


def _random_string(rng: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _random_assignment(
    rng: random.Random, names: list[str], value: str
) -> tuple[str, str]:
    return value, rng.choice(_ASSIGNMENT_TEMPLATES).format(rng.choice(names), value)


def _generate_credential(rng: random.Random) -> tuple[str, str]:
    """Return a synthetic secret and a phrase containing it."""
    kind = rng.choices(
        ["token", "hexadecimal", "random", "password", "url", "private key"],
        [6, 5, 3, 6, 2, 1],
    )[0]
    if kind == "token":
        prefix, alphabet, length = rng.choice(_TOKEN_FORMATS)
        token = prefix + _random_string(rng, alphabet, length)
        return rng.choice(
            [(token, token), _random_assignment(rng, _SECRET_NAMES, token)]
        )
    if kind == "url":
        password = _random_string(rng, _ALPHANUMERIC, 6, 8, 12, 16, 24, 64, 256)
        scheme = rng.choice(["https", "postgres", "redis"])
        user = rng.choice(["", "admin", "app", "root"])
        return password, f"{scheme}://{user}:{password}@host"
    if kind == "private key":
        body = "\n".join(
            _random_string(rng, _BASE_64, 64) for _ in range(rng.randint(1, 25))
        )
        headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{_random_string(rng, _HEX, 32).upper()}\n\n"
        body = rng.choice([body, headers + body])
        label = rng.choice(["", "RSA ", "EC "])
        pem_block = f"-----BEGIN {label}PRIVATE KEY-----\n{body}\n-----END {label}PRIVATE KEY-----"
        line_end = rng.choice(["\n", "\n", "\\n"])
        return body.replace("\n", line_end), pem_block.replace("\n", line_end)
    if kind == "password":
        return _random_assignment(rng, _SECRET_NAMES, _generate_password(rng))
    formats = {
        "hexadecimal": (_HEX, 16, 20, 24, 32, 40, 64),
        "random": (_BASE_64, 20, 32, 40),
    }
    return _random_assignment(rng, _SECRET_NAMES, _random_string(rng, *formats[kind]))


def _generate_password(rng: random.Random) -> str:
    """Generate a password with at least one character from each class that password policies require."""
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        _SPECIAL_CHARS,
    ]
    characters = [
        *map(rng.choice, char_classes),
        *_random_string(rng, "".join(char_classes), 2, 3, 4, 6, 10, 14, 20),
    ]
    return "".join(rng.sample(characters, len(characters)))


def _generate_hard_negative(
    rng: random.Random, corpus_words: list[str]
) -> tuple[str, str]:
    """Return a non-secret string that may match the candidate pattern, and a phrase containing it."""
    parts = rng.choices(corpus_words + _NON_SECRET_NAMES, k=rng.randint(3, 6))
    kind_weights = {
        "digest": 4,
        "uuid": 1,
        "number": 2,
        "name": 4,
        "address": 2,
        "placeholder": 3,
        "plain": 4,
        "link": 3,
    }
    kind = rng.choices(list(kind_weights), kind_weights.values())[0]
    if kind == "plain":
        sentence = " ".join(parts).capitalize() + rng.choice(["", ".", "!"])
        value = rng.choice(
            [
                rng.choice(_PLAIN_VALUES),
                parts[0],
                parts[0].title(),
                f"{parts[0]}.",
                sentence,
            ]
        )
        return _random_assignment(rng, rng.choice([_SECRET_NAMES, parts]), value)
    if kind == "link":
        public_id = _random_string(rng, _URL_SAFE, 8, 11, 22, 34)
        payload = _random_string(rng, _BASE_64, 40, 92, 400, 2000)
        page_url = f"https://example.org/{parts[0]}?{rng.choice(_NON_SECRET_PARAMETERS)}={public_id}"
        data_uri = f"data:{rng.choice(_MEDIA_TYPES)};base64,{payload}" + rng.choice(
            ["", "=", "=="]
        )
        return rng.choice(
            [
                (public_id, page_url),
                (payload, rng.choice(["{}", 'src="{}"', "url({})"]).format(data_uri)),
            ]
        )
    if kind == "placeholder":
        filler = rng.choice("xX*0") * rng.randint(8, 40)
        return _random_assignment(
            rng,
            _SECRET_NAMES,
            rng.choice(
                [*_PLACEHOLDERS, filler, filler, "_".join(parts), ".".join(parts)]
            ),
        )
    values_by_kind = {
        "digest": [_random_string(rng, _HEX, 24, 32, 40, 64)],
        "uuid": [str(uuid.UUID(int=rng.getrandbits(128), version=4))],
        "number": [
            _random_string(rng, string.digits, 16, 19),
            rng.choice("-.").join(
                _random_string(rng, string.digits, 3, 4) for _ in range(4)
            ),
        ],
        "name": [
            rng.choice(["", "", "_", "-", ".", "/"]).join(parts),
            "".join(part.title() for part in parts),
        ],
        "address": [
            f"{''.join(parts)}.{rng.randint(1, 99)}@mail{rng.randint(0, 9)}.example.org",
            f"https://example.org/{'/'.join(parts)}",
        ],
    }
    value = rng.choice(values_by_kind[kind])
    return rng.choice(
        [(value, value), _random_assignment(rng, _NON_SECRET_NAMES, value)]
    )
