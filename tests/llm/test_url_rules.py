import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from reelbase.llm.bloom_cascade import MAX_BYTES, CascadeTooLargeError, build_cascade
from reelbase.llm.reports import URL_RULES
from reelbase.llm.url_rules import VERDICTS, apply_url_rules
from tests.compare import collect_multiset, get_physical_plan
from tests.llm.corpora import with_conflicting_columns

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://example.org",
    "http://WWW.Example.ORG/es/?q=/en/1#x",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org?/es/",
    "http://example.org/ES/",
    "http://a.example.org/en/1\n://example.com/de/",
    "http://É.example.com/fr/" + "é" * 100_000,
    "http://" + "a." * 20_000 + "example.com/de/",
]


def brute_force(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict, domain, prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    if not matching_rules:
        return url, host, path, None, "allow"
    _, verdict, domain, prefix = max(matching_rules)
    return url, host, path, domain + prefix, verdict


def get_url_verdicts(spark, urls, rules, **options):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    rules_df = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )
    result = apply_url_rules(
        with_conflicting_columns(pages_df, "key", "host", "rule", "page"),
        rules_df,
        **options,
    )
    return result.select("url", "host", "path", "rule", "verdict")


@pytest.mark.parametrize("max_bytes", [MAX_BYTES, 100])
def test_verdicts_match_brute_force_and_skip_join_when_cascade_fits(spark, max_bytes):
    rng = random.Random(7)
    hosts = [f"h{i}.example.{tld}" for i in range(150) for tld in ("org", "com", "net")]
    paths = ["", "/", "/en/", "/en/1", "/en/12", "/es/", "/fr/x", "/de/"]
    random_rules = [
        (rng.choice(VERDICTS), rng.choice(hosts), rng.choice(paths)) for _ in hosts
    ]
    urls = [
        f"https://m.{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(2000)
    ] + EDGE_CASE_URLS
    invalid_rules = [
        (None, "net", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "net", "/"),
    ]
    result = get_url_verdicts(
        spark,
        urls,
        [*URL_RULES, *URL_RULES, *random_rules, *invalid_rules],
        max_bytes=max_bytes,
    )
    assert collect_multiset(result) == Counter(
        brute_force(url, [*URL_RULES, *random_rules]) for url in urls
    )
    operators = set(
        re.findall("Join|Exchange|Python", get_physical_plan(result).split("\n\n")[0])
    )
    assert operators == (set() if max_bytes == MAX_BYTES else {"Join", "Exchange"})


@pytest.mark.parametrize("max_bytes", [MAX_BYTES, 0])
def test_blocks_whole_word_host_matches_when_no_rule_applies(spark, max_bytes):
    # Synthetic test URLs.
    expected = {
        ("http://best-CASINO24.example.net/", None, "block"),
        ("http://casino.example.org/", "org/", "allow"),
        ("http://roads.example.net/casino", None, "allow"),
        ("http://ads.example.com", None, "block"),
        (None, None, "allow"),
    }
    blocked_words = spark.createDataFrame(
        [("Casino",), ("ads",), ("ads",), ("",), (None,)], "word string"
    )
    urls = [url for url, _, _ in expected]
    result = get_url_verdicts(
        spark, urls, URL_RULES, blocked_words=blocked_words, max_bytes=max_bytes
    )
    assert collect_multiset(result, "url", "rule", "verdict") == Counter(expected)


def test_handles_empty_pages_or_rules(spark):
    assert get_url_verdicts(spark, [], URL_RULES).collect() == []
    assert collect_multiset(get_url_verdicts(spark, EDGE_CASE_URLS, [])) == Counter(
        brute_force(url, []) for url in EDGE_CASE_URLS
    )


def test_cascade_eliminates_bloom_filter_false_positives(spark):
    key = col("key")
    all_keys = spark.range(200_000).toDF("key")
    cascade = build_cascade(all_keys.filter(key % 50 == 0), all_keys)
    assert len(cascade.filters) > 2
    assert sum(8 * len(bloom.words) for bloom in cascade.filters) < 3 * 4000
    assert not all_keys.filter(
        cascade.filters[0].might_contain(key) != (key % 50 == 0)
    ).isEmpty()
    assert all_keys.filter(cascade.contains(key) != (key % 50 == 0)).isEmpty()


def test_rejects_cascade_exceeding_max_bytes(spark):
    keys = spark.range(10_000).toDF("key")
    with pytest.raises(CascadeTooLargeError):
        build_cascade(keys, keys, max_bytes=1000)
