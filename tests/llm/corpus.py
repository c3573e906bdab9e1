"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Null and empty texts, null and duplicate IDs, and duplicate rows.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "?! …"),
    (None, None),
    (None, "a row that has no id at all"),
    (9005, "the very same row stands here twice"),
    (9005, "the very same row stands here twice"),
    (9005, "one id, and yet another text 😀 naïve Straße 東京"),
]

# Names that collide with the operators' internal or output columns, or that need quoting.
CLASHING_COLUMNS = """
    document key content copies count size runs row line line_no marks first rank score label draw set_id text_id
    _salt _parts spans kept removed token_ids decoded segments n_lines_removed a.b
""".split()


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, DOCS_SCHEMA)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def assert_extra_columns_preserved(rows, *overwritten: str) -> None:
    assert rows and all(
        row[name] == "extra"
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in overwritten
    )


def words(rng: random.Random, n: int, letters: str = "abcdefghilmnoprstu") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def generate_text(rng: random.Random, n: int, **options) -> str:
    return " ".join(words(rng, n, **options))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = words(rng, 1)[0]
    return " ".join(tokens)


def find_connected_components(n: int, edges) -> list[int]:
    """Label each of ``n`` nodes with the smallest node ID in its connected component."""
    labels = list(range(n))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
