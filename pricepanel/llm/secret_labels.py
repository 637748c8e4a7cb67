"""Build labelled findings for training a secret scanner.

A *finding* is a ``value`` with the text ``before`` and ``after`` it, and a ``label``: 1 for a
secret and 0 for a false positive. The best labels come from manually reviewing the output of
:func:`label_findings_by_rules`. Until those are available, :func:`add_synthetic_findings` provides
examples of formats that the rules do not cover.
"""

import random
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from pricepanel.llm.documents import text_bytes
from pricepanel.llm.secret_candidates import (
    find_candidates,
    find_rule_matches,
    extract_snippet,
)
from pricepanel.llm.shards import Batches, chunk_by_size, settle
from pricepanel.llm.shipping import ship_library

Finding = tuple[str, str, str, int]

_FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(["before", "value", "after"], pa.string())
    | {"label": pa.int32()}
)
_BYTES_PER_CHUNK = 2**20
_LOGIN_PROBABILITY = 0.6

_BASE62 = string.ascii_letters + string.digits
# Alphabets of machine-generated keys, and key prefixes used by well-known services.
_ALPHABETS = [
    _BASE62,
    _BASE62 + "+/",
    _BASE62 + "_-",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    "0123456789ABCDEF",
]
_KEY_PREFIXES = [
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "npm_",
    "hf_",
    "eyJ",
]
# (prefix, suffix) pairs found in configs and requests: those implying a secret, then neutral ones.
_SECRET_CONTEXTS = [
    ("Bearer ", "\n"),
    ('pwd = "', '"'),
    ("auth: ", "\n"),
    ("password is ", " "),
]
_NEUTRAL_CONTEXTS = [
    ('name = "', '"'),
    ("id: ", "\n"),
    ('"value": "', '",'),
    ("(", ")"),
    ("=", "&"),
]
# (prefix, suffix) pairs for human-chosen passwords, and for usernames that resemble them.
_PASSWORD_CONTEXTS = [
    ("password is ", " "),
    ("Password is ", "."),
    ('pwd = "', '"'),
    ("pwd=", ";"),
    ("Pwd=", ";"),
    ("pass: ", "\n"),
    ("_PASS=", "\n"),
    ("passphrase: ", "\n"),
    ("--password ", " "),
]
_USERNAME_CONTEXTS = [
    ("name is ", " "),
    ("user: ", "\n"),
    ("uid=", ";"),
    ("_USER=", "\n"),
    ("--user ", " "),
]
# Schemes of URLs that embed credentials, and password placeholders used in documentation.
_URL_SCHEMES = ["https", "ftp", "postgres", "mysql", "mongodb", "redis", "amqp"]
_PLACEHOLDERS = ["${%s}", "$%s", "<%s>", "{%s}", "{{%s}}", "[%s]"]


def label_findings_by_rules(docs: DataFrame) -> DataFrame:
    """Return one finding per candidate in each text, labelled 1 if it overlaps a rule match."""
    ship_library(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(_label_candidates, from_arrow_schema(_FINDINGS_SCHEMA))


def add_synthetic_findings(
    findings: DataFrame, n_blank_contexts: int = 500
) -> DataFrame:
    """Augment the findings with synthetic secrets and hard negatives.

    The context of each distinct false positive, and each of ``n_blank_contexts`` empty contexts,
    gets a random key and a hard negative such as a path, date or identifier.

    Some contexts also get a password in a config setting or URL that is identifiable only from
    the surrounding text, along with similar usernames, hosts and placeholders as negatives.
    """
    ship_library(findings.sparkSession)
    findings = settle(findings.select(*_FINDINGS_SCHEMA.names[1:]))
    blank_contexts = findings.sparkSession.range(
        n_blank_contexts, numPartitions=1
    ).selectExpr("''", "string(id)", "''")
    contexts = (
        findings.where("label = 0")
        .drop("label")
        .fillna("")
        .distinct()
        .union(blank_contexts)
    )
    return findings.union(
        contexts.mapInArrow(
            _generate_batches, from_arrow_schema(_FINDINGS_SCHEMA.remove(0))
        )
    )


def _label_candidates(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in zip(*batch.columns))
    documents = ((doc_id.as_py(), text.as_py()) for doc_id, text in rows)
    for chunk in chunk_by_size(
        documents, _BYTES_PER_CHUNK, lambda document: len(document[1]) + 1
    ):
        (ids, texts), rule_masks, findings = zip(*chunk), {}, []
        for row, start, stop in find_candidates(texts):
            if row not in rule_masks:
                rule_masks[row] = bytearray(len(texts[row]))
                for _, rule_start, rule_stop, _ in find_rule_matches(texts[row]):
                    rule_masks[row][rule_start:rule_stop] = b"\1" * (
                        rule_stop - rule_start
                    )
            parts = (
                part.decode(errors="ignore")
                for part in extract_snippet(texts[row], start, stop)
            )
            findings.append((ids[row], *parts, int(1 in rule_masks[row][start:stop])))
        if findings:
            yield pa.record_batch(list(zip(*findings)), _FINDINGS_SCHEMA)


def _generate_batches(batches: Batches) -> Batches:
    for batch in batches:
        contexts = zip(*(column.to_pylist() for column in batch.columns))
        findings = [
            finding for context in contexts for finding in _generate_findings(*context)
        ]
        yield pa.record_batch(list(zip(*findings)), _FINDINGS_SCHEMA.remove(0))


def _generate_findings(before: str, value: str, after: str) -> Iterator[Finding]:
    draw = random.Random(before + value + after)
    prefix, suffix = draw.choice(
        [*_SECRET_CONTEXTS, *_NEUTRAL_CONTEXTS, *[("", "")] * 9]
    )
    min_length = 10 if (prefix, suffix) in _SECRET_CONTEXTS else 16
    yield before + prefix, _generate_key(draw, min_length), suffix + after, 1
    words = [
        word for word in before.lower().split() if word.isascii() and word.isalpha()
    ]
    yield before + prefix, _generate_hard_negative(draw, words), suffix + after, 0
    if draw.random() < _LOGIN_PROBABILITY:
        for prefix, synthetic_value, suffix, label in draw.choice(
            [_generate_config_findings, _generate_url_findings]
        )(draw, words):
            yield before + prefix, synthetic_value, suffix + after, label


def _generate_config_findings(
    draw: random.Random, words: list[str]
) -> Iterator[Finding]:
    for label, contexts in enumerate(
        [[*_USERNAME_CONTEXTS, *_NEUTRAL_CONTEXTS, *[("", "")] * 5], _PASSWORD_CONTEXTS]
    ):
        prefix, suffix = draw.choice(contexts)
        yield prefix, _generate_password(draw, words), suffix, label


def _generate_url_findings(draw: random.Random, words: list[str]) -> Iterator[Finding]:
    user, name, *host_parts = (
        _generate_word(draw, words) for _ in range(draw.randint(4, 5))
    )
    scheme = draw.choice(_URL_SCHEMES)
    host = ".".join(host_parts) + draw.choice(["", f"/{name}"])
    password = draw.choice(
        [
            _generate_key(draw, 8).replace("/", "-"),
            _generate_password(draw, words),
            name,
        ]
    )
    placeholder = draw.choice(_PLACEHOLDERS) % draw.choice(["password", name.upper()])
    url_prefix = f"{scheme}://{user}:"
    yield url_prefix, password, f"@{host}", 1
    negatives = [
        (
            url_prefix,
            draw.choice([placeholder, placeholder, "*" * len(name)]),
            f"@{host}",
        ),
        (f"{url_prefix}{password}@", host, ""),
        (f"{scheme}:", f"//{user}", f":{password}@"),
    ]
    yield from ((*finding, 0) for finding in negatives)


def _generate_password(draw: random.Random, words: list[str]) -> str:
    """Generate a password of one or two words and a number, with optional capitals or leetspeak."""
    apply_case = draw.choice([str.lower, str.title])
    stem = "".join(
        apply_case(_generate_word(draw, words)) for _ in range(draw.randint(1, 2))
    )
    if draw.random() < 0.3:
        stem = stem.translate(str.maketrans("aeio", "4310"))
    number = draw.choice([draw.randrange(1000), draw.randrange(1950, 2030)])
    return f"{stem}{draw.choice(['', '', '', *'!#_'])}{number}"


def _generate_word(draw: random.Random, words: list[str]) -> str:
    if words and draw.random() < 0.5:
        return draw.choice(words)
    letter_choices = (
        "bcdfghjklmnpqrstvwxz",
        "aeiouy",
        ["", "", *"cdglmnrst"],
    ) * draw.randint(1, 3)
    return "".join(map(draw.choice, letter_choices))


def _generate_key(draw: random.Random, min_length: int) -> str:
    alphabet = draw.choice(_ALPHABETS)
    length = draw.randint(min_length, 48)
    body = draw.choices(alphabet, k=length)
    for index in draw.sample(range(1, length - 1), 2):
        body[index] = draw.choice(string.digits)
    if draw.random() < 0.2:
        body.insert(draw.randrange(1, length), draw.choice(".!@#$%*"))
    prefix = draw.choice(_KEY_PREFIXES) if draw.random() < 0.3 else ""
    return prefix + "".join(body) + "=" * draw.randrange(3) * ("+" in alphabet)


def _generate_hard_negative(draw: random.Random, words: list[str]) -> str:
    def generate_digits(separator: str, *lengths: int) -> str:
        return separator.join(
            "".join(draw.choices(string.digits, k=n)) for n in lengths
        )

    parts = [_generate_word(draw, words) for _ in range(draw.randint(2, 5))]
    apply_case = draw.choice([str.lower, str.upper, str.title])
    generators = [
        lambda: parts[0] + "".join(map(str.title, parts[1:])),
        lambda: apply_case(draw.choice(["", *"_-./"]).join(parts)),
        lambda: f"{'/' * draw.randrange(3)}{'/'.join(parts)}/{generate_digits('', 4)}.{parts[-1]}",
        lambda: f"{parts[0]}{generate_digits('', draw.randrange(4))}@{parts[1]}.com",
        lambda: f"{parts[0]}-{generate_digits('.', 1, 2, 1)}",
        lambda: generate_digits("-", 4, 2, 2)
        + draw.choice(["", f"T{generate_digits('', 2)}"]),
        lambda: generate_digits(
            draw.choice(["", *".-/"]), *draw.choices([2, 3, 4], k=4)
        ),
        lambda: str(uuid.UUID(int=draw.getrandbits(128), version=4)),
    ]
    return draw.choice(generators)()
