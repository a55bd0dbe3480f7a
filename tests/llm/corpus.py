"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "serial digest key _key _keeps_one _rank _salt kept score label offset a.b".split()
)

_WORDS = [
    f"{a}{b}{c}"
    for a in "bdfgklmnprstvz"
    for b in ("a", "e", "i", "o", "u", "ai", "ou")
    for c in "dklmnrstx"
]


def random_text(seed: int, n_words: int, vocabulary: Sequence[str] = _WORDS) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word insertions, deletions or substitutions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[index : index + n_deleted] = rng.choices(_WORDS, k=n_inserted)
    return " ".join(words)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))
