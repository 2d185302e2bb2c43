"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from forecourt.errors import InputError
from forecourt.llm.bpe import BpeCodec, Vocabulary
from forecourt.llm.decontamination import Decontamination
from forecourt.llm.html_extraction import HtmlExtractor
from forecourt.llm.jaccard_join import JaccardJoin
from forecourt.llm.license_scan import LicenseScanner
from forecourt.llm.paragraph_dedup import ParagraphDedup
from forecourt.llm.quality_classifier import CoTraining
from forecourt.llm.quality_rules import QualityRules
from forecourt.llm.spans import total_span_length
from forecourt.llm.suffix_dedup import SuffixDedup
from forecourt.llm.url_filter import UrlFilter
from forecourt.runtime import create_small_df

TOKENIZER_FILE = "byte_bpe_50k.json"

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Blocklist of tracking, gambling and pharmacy spam sites, applied when no URL rule matches.
BLOCKED_SITES = (
    "ads-track.example.com",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_trusted_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    labels = read_table(spark, folder, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level vocabulary, by default from ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Vocabulary.from_file(Path(tokenizer_dir, TOKENIZER_FILE))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, up to two substitutions."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    result = Decontamination().find(docs, benchmark)
    return result.select(
        "doc_id",
        "contaminated",
        _size_as_long("item_ids").alias("n_items"),
        _size_as_long("spans").alias("n_spans"),
        "n_covered_words",
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, folder, "pages")
    extracted = HtmlExtractor.fit(pages).extract(pages)
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and edge count at Jaccard similarity >= 0.8."""
    return JaccardJoin().find(read_table(spark, folder, "documents"))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and return removal statistics per document."""
    result = SuffixDedup().find(read_table(spark, folder, "documents"))
    return result.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        _size_as_long("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability from a model co-trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return CoTraining().fit(docs, read_table(spark, folder, "labels")).score(docs)


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict under the crawl's URL rules and site blocklist."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    blocklist = create_small_df(
        spark, [(site, "") for site in BLOCKED_SITES], "host string, path string"
    )
    return UrlFilter().judge(read_table(spark, folder, "pages"), rules, blocklist)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    tokenized = BpeCodec.compile(docs, load_production_vocabulary()).round_trip(docs)
    return tokenized.select(
        "doc_id",
        _size_as_long("ids").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's licence phrases and notices; the score is the best template coverage."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    scanned = LicenseScanner().scan(read_table(spark, folder, "documents"))
    all_matches = concat("phrases", "notices")
    return scanned.select(
        "doc_id",
        "n_words",
        _size_as_long("phrases").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases")).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["coverage"]), lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, similarity to the trusted documents and filter decision."""
    docs = read_table(spark, folder, "documents")
    return QualityRules().fit(docs, read_trusted_doc_ids(spark, folder)).judge(docs)


def paragraph_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove paragraphs and long passages that also appear in an earlier document."""
    result = ParagraphDedup().find(read_table(spark, folder, "documents"))
    return result.select(
        "doc_id",
        (col("n_shared") > 0).alias("has_repeats"),
        "n_shared",
        _size_as_long("spans").alias("n_spans"),
        total_span_length("spans").alias("n_removed"),
        "text",
    )


def _size_as_long(column: str) -> Column:
    return size(column).cast("long")
