"""Builders for small test corpora. All text is synthetic."""

import random

from pricepanel.runtime.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka lo mi nu pa ri ta vo",
    "bb": "sch ein ung ber zäh keit öl tz",
    "cc": "жи ло ст ва ны пр ко ем",
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def make_documents_df(spark, texts):
    """Create a documents DataFrame from texts, with ``doc_id`` starting at 0."""
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows and ids."""
    rng = random.Random(5)
    duplicate_row = (7, generate_text(rng, 120), "aa", "web")
    return [
        (1, None, None, None),
        (2, "", "aa", "web"),
        (3, " \t\n ", "bb", None),
        (4, "12 34 !?", None, "books"),
        (5, generate_text(rng, 320_000), "aa", "books"),
        (6, "é" * 30_000, "bb", "web"),
        duplicate_row,
        duplicate_row,
        (8, generate_text(rng, 90, "bb"), "bb", "web"),
        (8, generate_text(rng, 90, "cc"), "cc", "web"),
        (None, generate_text(rng, 80, "cc"), "cc", "wiki"),
        (-9, "one", "aa", ""),
    ]
