import random

from skytally.llm import queries, statements
from skytally.llm.url_rules import apply_url_rules
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_matches_sql

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def find_longest_matching_rule(rules, host, path):
    matches = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(matches)[2:] if matches else (None, "block")


def test_selects_longest_match_among_nested_rules(spark, as_if_large):
    rng = random.Random(4)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        path = "/" + "".join(rng.choices("a/!é😀", k=rng.randrange(max_path_length)))
        return host, path if rng.random() < 0.9 else ""

    rules = [
        (*generate_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    url_parts = [generate_host_and_path(4, 6) for _ in range(1000)] + [
        ("a.a", "/a")
    ] * 500
    pages = spark.createDataFrame(
        [(n, f"http://{host}{path}?q#f") for n, (host, path) in enumerate(url_parts)],
        PAGES,
    )

    result = apply_url_rules(
        pages, spark.createDataFrame(rules, RULES), default="block"
    )
    expected = [
        (page_id, *parts, *find_longest_matching_rule(rules, *parts))
        for page_id, parts in enumerate(url_parts)
    ]
    assert (
        collect_sorted_rows(result, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Example.ORG", "/a", "allow"),
        ("example.org", "/a", "block"),
        ("net", None, "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("org", "/", None),
        ("org", "/", "maybe"),
        ("org", "/a#", "block"),
    ]
    cases = {
        None: ("", "", None, "allow"),
        "example.org/a": ("", "", None, "allow"),
        "HTTP://WWW.ÉXAMPLE.Net?x=/a": ("www.Éxample.net", "", "net", "block"),
        "https://x.example.org/ab#://c": (
            "x.example.org",
            "/ab",
            "example.org/a",
            "block",
        ),
        "https://example.org/A": ("example.org", "/A", None, "allow"),
        "https://notexample.org/a": ("notexample.org", "/a", None, "allow"),
        "://"
        + "a." * 20_000
        + "net/\n": ("a." * 20_000 + "net", "/\n", "net", "block"),
    }
    pages = spark.createDataFrame([(None, url) for url in cases] * 2, PAGES).selectExpr(
        "*", "1 AS RULE", "2 AS _salt"
    )
    actual = apply_url_rules(pages, spark.createDataFrame(rules, RULES)).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == cases
    assert [row["_salt"] for row in actual] == [2] * 14


def test_handles_empty_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], PAGES)
    rules = spark.createDataFrame([("org", "/", "block")], RULES)
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert collect_sorted_rows(
        apply_url_rules(pages, rules.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]


def test_sample_page_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), statements.URL_VERDICTS, sample_dir
    )
