"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

from forecourt.runtime import create_small_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = [
    "row",
    "spans",
    "start",
    "bucket",
    "words",
    "score",
    "kept",
    "count",
    "_salt",
    "a.b",
]


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase + "éßñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_words(text: str, positions) -> str:
    """Return the text with the words at ``positions`` replaced by new ones."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{position}{words[position]}"
    return " ".join(words)


def documents(spark, texts):
    """Create a multi-partition DataFrame of the texts, with ids starting at 0."""
    return create_small_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def make_documents_with_conflicting_columns(spark, rows):
    """Create a DataFrame of ids and texts, with extra columns to test for name collisions."""
    df = create_small_df(spark, rows, "doc_id long, text string")
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
