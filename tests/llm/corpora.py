"""Small test corpora. All text is synthetic."""

import os
import random
import re
from collections import Counter

from tests.support import make_dataframe

DOCUMENTS_DDL = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "place",
    "block",
    "score",
    "digest",
    "words",
    "number",
    "_slice",
    "_salt",
)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(
    seed,
    num_words,
    syllables=("ta", "ri", "mon", "sel", "u", "ka", "do", "ven", "pi", "ch"),
):
    rng = random.Random(seed)
    words = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words))
    return " ".join(map("".join, words))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def make_edge_case_documents():
    """Return rows with nulls, empty and very long texts, ties, duplicate rows and duplicate IDs."""
    shared_text = generate_text("story", 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, shared_text),
        (4, shared_text),
        (5, shared_text.replace(" ", "\n")),
        (6, shared_text.upper()),
        (7, generate_text("one", 30)),
        (7, generate_text("other", 30)),
        (None, shared_text),
        (None, generate_text("nameless", 30)),
        (None, None),
        (-8, "Zwölf Wörter ▁ 漢字 😀 \x00 <|endoftext|> İ"),
        (9, generate_text("long", 60_000)),
        (10, "x" * 30_000),
        (11, "again " * 5_000),
        (2**62, "12 34 !?"),
    ]


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame with an extra column for each conflicting column name."""
    extra_cols = [f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        make_dataframe(spark, DOCUMENTS_DDL, rows)
        .repartition(num_partitions)
        .selectExpr("*", *extra_cols)
    )


def count_rows_by(df, *columns):
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))
