import re
from itertools import product

import pytest

from forecourt.llm import queries
from forecourt.llm.url_filter import UrlFilter
from forecourt.runtime import create_small_df
from tests.llm.corpus import collect_by_id

# All URLs here are synthetic test data.
HOSTS = [
    "org",
    "Example.ORG",
    "a.b.example.org",
    "badexample.org",
    "example.org.",
    "É.com",
    "",
]
HOSTS += [
    "example.org:80",
    "me@example.org",
    "casino-win.example.com",
    "m.casino-win.example.com",
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/",
    "/ES/",
    "/en/1",
    "/en/19?a=/es/",
    "?/es/",
    "#x",
    "/fr/é",
    "/de/\n",
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "example.org/es/",
    "a://b.com/de/://example.org/es/",
    "/x?u=http://c.com/fr/",
]
URLS += ["http://" + "a." * 20_000 + "org/" + "x" * 100_000]


def brute_force_url_filter(
    url, rules=queries.URL_RULES, blocked_sites=queries.BLOCKED_SITES
):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
    ]
    if matching_rules:
        best_rule = max(
            matching_rules, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2])
        )
        return host, path, best_rule[0] + best_rule[1], best_rule[2]
    is_blocklisted = any(f".{host}".endswith(f".{site}") for site in blocked_sites)
    return host, path, None, "block" if is_blocklisted else "allow"


def make_pages_df(spark, rows):
    pages = create_small_df(spark, rows, "page_id long, url string")
    return pages.selectExpr(
        "*", "1 AS host", "1 AS path", "1 AS rule", "1 AS keys", "1 AS row"
    )


def make_rules_df(spark, rules):
    return create_small_df(spark, rules, "host string, path string, verdict string")


@pytest.mark.parametrize(
    "url_filter",
    [UrlFilter(), UrlFilter(digest_bits=1), UrlFilter(max_index_bytes=0)],
    ids=["indexed", "colliding", "joined"],
)
def test_verdicts_match_brute_force(spark, url_filter):
    rules = [
        *queries.URL_RULES,
        ("com", "/fr/", "block"),
        ("b.example.org", "/e", "allow"),
    ]
    blocklist_df = make_rules_df(
        spark, [(site.upper(), None, None) for site in queries.BLOCKED_SITES]
    )
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("example.or", "g/", "block"),
    ]
    pages = make_pages_df(spark, enumerate(URLS))
    actual = collect_by_id(
        url_filter.judge(
            pages, make_rules_df(spark, rules + invalid_rules), blocklist_df
        ),
        "page_id",
    )
    assert [actual[page_id][1:5] for page_id in range(len(URLS))] == [
        brute_force_url_filter(url, rules) for url in URLS
    ]


def test_handles_empty_tables_and_duplicate_rows(spark):
    rules = make_rules_df(spark, queries.URL_RULES)
    assert UrlFilter().judge(make_pages_df(spark, []), rules).collect() == []
    pages = make_pages_df(spark, [(None, "http://a.com/de/")] * 2)
    actual = UrlFilter().judge(pages, make_rules_df(spark, [])).collect()
    assert actual == [(None, "a.com", "/de/", None, "allow", None)] * 2


def test_query_matches_brute_force(spark, medium_dir):
    pages = queries.read_table(spark, medium_dir, "pages").collect()
    actual = collect_by_id(queries.url_filter(spark, medium_dir), "page_id")
    expected = {page.page_id: brute_force_url_filter(page.url) for page in pages}
    assert {page_id: row[1:5] for page_id, row in actual.items()} == expected
