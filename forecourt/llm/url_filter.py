"""Allow or block URLs using a memory-mapped, sorted array of 64-bit digests.

An entry is a host followed by a path prefix, such as ``example.org/es/``. It matches URLs on that
host or any subdomain whose path starts with the prefix. Spark generates the candidate entries for
each URL and hashes them with xxHash. Tasks look up the hashes by binary search and then compare the
full strings, so hash collisions never affect the verdict.

The longest matching rule wins. Ties go to the longer host, then to block. If no rule matches, a
matching blocklist entry blocks the URL. Everything else is allowed.

The host extends from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL, and
is ASCII-lowercased. The path extends from there to ``?``, ``#`` or the end. No other normalisation
is applied.

Edge cases: every row gets exactly one verdict, regardless of its id. A URL that is null or lacks
``://`` has an empty host and path and is allowed. An entry without a host is ignored, an entry
without a path matches the whole site, and a rule blocks unless its verdict is ``allow``. Other
columns are not read. Long URLs are not truncated.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    left,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from forecourt.llm.arrays import (
    from_binary_array,
    from_list_array,
    concat_ranges,
    lengths_to_row_indices,
    to_binary_array,
    to_list_array,
)
from forecourt.llm.documents import bind_once, text_or_empty
from forecourt.llm.mapped import MappedArrays
from forecourt.llm.workers import map_batches
from forecourt.operators.joins import lookup
from forecourt.runtime import snapshot

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Entry kinds in ascending precedence. If an entry has several kinds, the highest applies.
_ABSENT, _LISTED, _ALLOWED, _BLOCKED = range(4)


@dataclass(frozen=True)
class UrlFilter:
    """Filter URLs against allow/block rules and an optional blocklist.

    Lists larger than ``max_index_bytes`` use a join instead of the index, with identical verdicts.
    Lowering ``digest_bits`` truncates the keys, which adds collisions but never changes a verdict.
    """

    max_index_bytes: int = 256 * 2**20
    digest_bits: int = 64

    def judge(
        self, pages: DataFrame, rules: DataFrame, blocklist: DataFrame | None = None
    ) -> DataFrame:
        """Return each page's ``host``, ``path``, winning ``rule``, ``verdict`` and ``listed`` entry.

        ``listed`` is the longest matching blocklist entry. ``rules`` must have ``host``, ``path``
        and ``verdict`` columns; ``blocklist`` must have ``host`` and ``path``.
        """
        kind = when(col("verdict") == "allow", _ALLOWED).otherwise(_BLOCKED)
        entries = _select_valid_entries(rules, kind)
        if blocklist is not None:
            entries = entries.union(_select_valid_entries(blocklist, lit(_LISTED)))
        index_bytes, max_labels, path_lengths = entries.agg(
            F.sum(octet_length("entry") + 20),
            F.max(size(split("host", r"\."))),
            collect_set(length("path")),
        ).first()
        entries = entries.groupBy("entry").agg(F.max("kind").alias("kind"))
        urls = pages.select(
            "page_id",
            _ascii_lower(
                regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 1)
            ).alias("host"),
            regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 2).alias(
                "path"
            ),
        ).withColumn("candidates", _candidate_entries(max_labels or 1, path_lengths))

        probe = (
            self._probe_index
            if (index_bytes or 0) <= self.max_index_bytes
            else _probe_by_join
        )
        probed = probe(urls, entries)
        rule_match = _longest_match(_ALLOWED, _BLOCKED)
        blocklist_match = _longest_match(_LISTED)
        is_allowed = (
            coalesce(rule_match.kind, blocklist_match.kind, lit(_ALLOWED)) == _ALLOWED
        )
        return probed.select(
            "page_id",
            "host",
            "path",
            rule_match.entry.alias("rule"),
            when(is_allowed, "allow").otherwise("block").alias("verdict"),
            blocklist_match.entry.alias("listed"),
        )

    def _digest(self, entry: Column) -> Column:
        return shiftright(xxhash64(entry), 64 - self.digest_bits)

    def _probe_index(self, urls: DataFrame, entries: DataFrame) -> DataFrame:
        """Look up each URL's candidates in a memory-mapped index and add their ``kinds``."""
        table = (
            entries.withColumn("key", self._digest(col("entry")))
            .toArrow()
            .sort_by("key")
        )
        strings, offsets = from_binary_array(table["entry"].combine_chunks())
        arrays = {name: table[name].to_numpy() for name in ("key", "kind")}
        arrays |= {"strings": strings, "offsets": offsets}
        index = MappedArrays.publish(urls.sparkSession, "url-index", arrays)
        keyed_urls = urls.withColumn("keys", transform("candidates", self._digest))
        schema = f"{urls.schema.toNullable().toDDL()}, kinds array<int>"
        return map_batches(keyed_urls, partial(_probe, index=index), schema)


def _probe(urls: pa.RecordBatch, index: MappedArrays) -> pa.RecordBatch:
    arrays = index.open()
    keys, offsets = from_list_array(urls["keys"])
    hit_starts = np.searchsorted(arrays["key"], keys)
    n_hits = np.searchsorted(arrays["key"], keys, side="right") - hit_starts
    candidate_ids = lengths_to_row_indices(n_hits)
    entry_ids = concat_ranges(hit_starts, n_hits)
    entry_strings = to_binary_array(arrays["strings"], arrays["offsets"]).take(
        entry_ids
    )
    candidate_strings = (
        urls["candidates"].flatten().take(candidate_ids).cast(entry_strings.type)
    )
    is_match = pc.equal(entry_strings, candidate_strings).to_numpy(zero_copy_only=False)
    kinds = np.full(len(keys), _ABSENT, np.int32)
    kinds[candidate_ids[is_match]] = arrays["kind"][entry_ids[is_match]]
    return urls.drop_columns("keys").append_column(
        "kinds", to_list_array(kinds, offsets)
    )


def _probe_by_join(urls: DataFrame, entries: DataFrame) -> DataFrame:
    urls = snapshot(urls.withColumn("row", monotonically_increasing_id()))
    candidates = urls.select("row", posexplode("candidates").alias("no", "entry"))
    matches = (
        lookup(candidates, entries, ["entry"], spread_by="row", how="inner")
        .groupBy("row")
        .agg(map_from_entries(collect_list(struct("no", "kind"))).alias("found"))
    )
    kinds = transform(
        "candidates", lambda _, i: coalesce(col("found")[i], lit(_ABSENT))
    )
    return urls.join(matches, "row", "left").withColumn("kinds", kinds)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _select_valid_entries(df: DataFrame, kind: Column) -> DataFrame:
    """Normalise entries and drop those that could never match a URL."""
    host = _ascii_lower(col("host")).alias("host")
    path = text_or_empty("path").alias("path")
    return (
        df.select(host, path, kind.alias("kind"))
        .filter("host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')")
        .withColumn("entry", concat("host", "path"))
    )


def _candidate_entries(max_labels: int, path_lengths: list[int]) -> Column:
    """Build a URL's candidate entries (host suffix plus path prefix), shortest host first.

    Only suffixes of up to ``max_labels`` labels and prefixes of the given lengths are generated.
    """
    host = col("host")
    path = col("path")
    dot = lit(".")
    label_counts = sequence(lit(1), lit(max_labels))
    domains = transform(
        label_counts, lambda n: call_function("substring_index", host, dot, -n)
    )
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= length(path)
    )

    def cross_with_domains(prefixes: Column) -> Column:
        def prepend_domain(domain: Column) -> Column:
            return transform(prefixes, lambda prefix: concat(domain, prefix))

        return flatten(transform(array_distinct(domains), prepend_domain))

    return bind_once(transform(lengths, lambda n: left(path, n)), cross_with_domains)


def _longest_match(*kinds: int) -> Column:
    """Return the longest candidate of the given kinds as a struct with ``entry`` and ``kind``."""

    def rank_candidate(entry: Column, position: Column) -> Column:
        kind = get("kinds", position)
        rank = struct(
            length(entry),
            position.alias("no"),
            entry.alias("entry"),
            kind.alias("kind"),
        )
        return when(kind.isin(*kinds), rank)

    return array_max(transform("candidates", rank_candidate))
