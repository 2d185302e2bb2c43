"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` Parquet tables.
Each stage is checkpointed to shared storage, so executor loss never recomputes an earlier stage.

Edge cases: documents with a null ``text`` or ``doc_id`` are dropped, rows are deduplicated by id,
and nulls in other columns pass through. Columns outside the ``documents`` schema are dropped.
Empty input produces empty output, and long texts are not truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from forecourt.llm.bpe import BpeCodec
from forecourt.llm.decontamination import Decontamination
from forecourt.llm.jaccard_join import JaccardJoin
from forecourt.llm.quality_rules import QualityRules
from forecourt.llm.queries import (
    load_production_vocabulary,
    read_table,
    read_trusted_doc_ids,
)
from forecourt.llm.suffix_dedup import SuffixDedup
from forecourt.runtime import snapshot
from forecourt.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null text."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return QualityRules().fit(docs, read_trusted_doc_ids(spark, sf_dir)).remove(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Blank texts are never duplicates."""
    return JaccardJoin().remove(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring and drop documents that end up blank."""
    deduped_df = SuffixDedup().remove(docs.select(DOCUMENT_COLUMNS))
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Documents with null text are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return Decontamination().remove(docs.select(DOCUMENT_COLUMNS), benchmark_df)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` and the SHA-256 of the decoded text. Null text is treated as empty."""
    encoded_df = BpeCodec.compile(docs, load_production_vocabulary()).round_trip(docs)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the tokens of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new Parquet folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
