"""Shared helpers for normalizing, joining and filtering documents in the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    struct,
    to_json,
    transform,
    xxhash64,
)

from forecourt.operators.joins import bloom_semi_join, bloom_anti_join


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is
    kept, so duplicate rows count once. Texts are shuffled only if there are duplicate ids.
    """
    valid_docs = docs.filter(isnotnull("doc_id"))
    if (
        valid_docs.groupBy("doc_id")
        .agg(count("*").alias("n"))
        .filter("n > 1")
        .isEmpty()
    ):
        return valid_docs
    row = row_as_struct(valid_docs)
    max_row = max_by(row, struct("text", to_json(row)))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id. Null texts become empty strings."""
    return deduplicate_by_doc_id(select_texts(docs))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from every row. Null texts become empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def join_findings(
    texts: DataFrame, findings: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join texts to their findings, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(findings.hint("shuffle_hash"), key, how)


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``unwanted`` on ``doc_id``, leaving the columns unchanged."""
    rows = docs.select("doc_id", row_as_struct(docs).alias("row"))
    return join_findings(rows, unwanted.select("doc_id"), "left_anti").select("row.*")


def without_few(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Like ``without``, but optimized for removing few documents.

    A Bloom filter lets nearly all other rows skip the shuffle, at the cost of a second scan.
    """
    rows = docs.select(col("doc_id").cast("long"), row_as_struct(docs).alias("row"))
    unwanted_ids = unwanted.select(col("doc_id").cast("long"))
    id_hash = xxhash64("doc_id")
    false_positives = join_findings(
        bloom_semi_join(rows, unwanted_ids, id_hash), unwanted_ids, "left_anti"
    )
    return (
        bloom_anti_join(rows, unwanted_ids, id_hash)
        .union(false_positives)
        .select("row.*")
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with temporary columns."""
    return struct(*(col("`" + name.replace("`", "``") + "`") for name in df.columns))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return transform(array(value), lambda x: func(x))[0]
