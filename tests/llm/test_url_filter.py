import random

import pytest
from pyspark.sql.functions import lit, xxhash64

from chandlery.llm.queries import URL_RULES
from chandlery.llm.url_filter import index_rules, classify_urls
from chandlery.storage.table import create_small_df
from tests.compare import assert_rows_equal

# All hosts and URLs in this module are synthetic.
CASES = [
    ("http://a.net/x?q=/en/", "a.net", "/x", "net/", "block"),
    (
        "https://WWW.Example.NET/en/1#top",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("https://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
    ("https://example.com/de", "example.com", "/de", None, "allow"),
    ("https://example.net?/en/", "example.net", "", None, "allow"),
    ("https://example.net:80/en/", "example.net:80", "/en/", None, "allow"),
    ("x://É.org/fr/a://b.net/", "É.org", "/fr/a://b.net/", "org/fr/", "allow"),
    ("://net/\n", "net", "/\n", "net/", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def build_rule_index(spark, rules, **kwargs):
    rules_df = create_small_df(spark, rules, "host string, path string, verdict string")
    return index_rules(rules_df, **kwargs)


def judged(spark, urls, index, *args):
    pages_df = create_small_df(spark, [(url,) for url in urls], "url string")
    conflicting_columns = {name: lit(1) for name in ("host", "path", "rule", "verdict")}
    return classify_urls(pages_df.withColumns(conflicting_columns), index, *args)


def test_parses_urls_and_applies_rules(spark):
    host, path = "a." * 50_000 + "net", "/b" * 500_000
    cases = [*CASES, CASES[0], (f"http://{host}{path}", host, path, "net/", "block")]
    assert_rows_equal(
        judged(spark, [case[0] for case in cases], build_rule_index(spark, URL_RULES)),
        cases,
    )


@pytest.mark.parametrize("digest", [xxhash64, lambda key: xxhash64(key) % 3])
def test_multi_file_index_with_hash_collisions_matches_brute_force(spark, digest):
    rng = random.Random(1)

    def generate_host_and_path():
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xé/", k=rng.randrange(5)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(80)
    }
    expected = []
    for host, path in (generate_host_and_path() for _ in range(400)):
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for (rule_host, path_prefix), verdict in rules.items()
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        best_match = max(matching_rules, default=(0, 0, None, "block"))
        expected.append((f"http://{host}{path}", host, path, *best_match[2:]))
    index = build_rule_index(
        spark, [(*key, rules[key]) for key in rules], file_bytes=300, digest=digest
    )
    assert len(index.files) > 1
    assert_rows_equal(
        judged(spark, [row[0] for row in expected], index, "block"), expected
    )


def test_edge_case_rules(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "", "block"),
        ("b", "", None),
    ]
    verdicts_df = judged(
        spark, ["http://a.org", "http://b/", None], build_rule_index(spark, rules)
    )
    assert_rows_equal(
        verdicts_df.select("rule", "verdict"),
        [("a.org", "block"), *[(None, "allow")] * 2],
    )


def test_scratch_path_supports_special_characters(spark, monkeypatch, folder):
    monkeypatch.setattr(
        "chandlery.llm.url_filter.scratch_path", lambda *_: f"{folder}/my rules #1"
    )
    assert_rows_equal(
        judged(spark, [CASES[0][0]], build_rule_index(spark, URL_RULES)), CASES[:1]
    )


def test_rejects_rules_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        build_rule_index(spark, URL_RULES, max_bytes=20)


def test_empty_input(spark):
    assert_rows_equal(judged(spark, [], build_rule_index(spark, URL_RULES)), [])
    unmatched_df = judged(spark, ["http://a.net/"], build_rule_index(spark, []))
    assert_rows_equal(unmatched_df.select("rule", "verdict"), [(None, "allow")])
