import random

import pytest

from aerostrata.frames import literal_frame
from aerostrata.llm.url_filter import RULES_SCHEMA, classify_urls, read_rules
from tests.llm.corpus import add_conflicting_columns


def collect_url_verdicts(spark, urls, rules, **options) -> list:
    pages = add_conflicting_columns(
        literal_frame(spark, enumerate(urls), "page_id bigint, url string"),
        "rule",
        "verdict",
        "path",
    )
    return (
        classify_urls(pages, literal_frame(spark, rules, RULES_SCHEMA), **options)
        .orderBy("page_id")
        .collect()
    )


def test_parses_host_and_path_of_edge_case_urls(spark):
    expected = {
        "HTTP://WWW.Éxample.COM/En/x?q=/a#b": ("www.Éxample.com", "/En/x"),
        "a://b?c://d/e": ("b", ""),
        "x/y://h#/p": ("h", ""),
        "http://user@h:80/p\nq": ("user@h:80", "/p\nq"),
        "://": ("", ""),
        "example.com/en/": ("", ""),
        "": ("", ""),
        None: ("", ""),
        "http://"
        + "a." * 50_000
        + "org"
        + "/b" * 50_000: ("a." * 50_000 + "org", "/b" * 50_000),
    }
    result = collect_url_verdicts(spark, expected, [("block", "org", "/b/")])
    assert [(row.host, row.path) for row in result] == list(expected.values())
    assert [row.verdict for row in result] == ["allow"] * 8 + ["block"]


def test_precedence_is_longest_rule_then_longest_host_then_block(spark):
    rules = [
        ("block", "com", "/abcd"),
        ("allow", "B.com", "/ab"),
        ("allow", "c.org", None),
        ("block", "c.org", ""),
        ("allow", "c.org", "/free"),
        (None, "net", "/"),
        ("allow", None, "/"),
    ]
    urls = [
        "x://b.com/abcd",
        "x://bb.com/abcd",
        "x://c.org",
        "x://a.c.org/freedom",
        "x://b.com/a",
        "x://a.net/",
    ]
    assert [
        (row.rule, row.verdict)
        for row in collect_url_verdicts(spark, urls, rules, default="block")
    ] == [
        ("b.com/ab", "allow"),
        ("com/abcd", "block"),
        ("c.org", "block"),
        ("c.org/free", "allow"),
        (None, "block"),
        (None, "block"),
    ]


def test_matches_brute_force_with_prefix_collisions_and_broadcast_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)

    def generate_address() -> tuple[str, str]:
        labels, path_chars = (
            rng.choices(alphabet, k=rng.randint(1, 4)) for alphabet in ("abcde", "xy/")
        )
        return ".".join(labels), "/" + "".join(path_chars)

    rules = [(rng.choice(["allow", "block"]), *generate_address()) for _ in range(2500)]
    pages = [generate_address() for _ in range(300)]
    result = collect_url_verdicts(
        spark, [f"http://{host}{path}" for host, path in pages], rules, prefix_bytes=1
    )
    for row, (host, path) in zip(result, pages, strict=True):
        host_rules = [(v, h, p) for v, h, p in rules if f".{host}".endswith(f".{h}")]
        matching_rules = [
            (len(h + p), len(h), v, h + p)
            for v, h, p in host_rules
            if path.startswith(p)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "allow", None)
        )[2:]


def test_handles_duplicate_rows_null_keys_and_empty_tables(spark):
    pages = literal_frame(
        spark,
        [(1, "x://a/"), (1, "x://a/"), (None, "x://b/")],
        "page_id bigint, url string",
    )
    empty_rules = literal_frame(spark, [], RULES_SCHEMA)
    result = classify_urls(pages, empty_rules).orderBy("page_id").collect()
    assert [(row.page_id, row.rule, row.verdict) for row in result] == [
        (key, None, "allow") for key in (None, 1, 1)
    ]
    assert collect_url_verdicts(spark, [], [("block", "com", "/")]) == []


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="invalid URL rule: com/"):
        collect_url_verdicts(spark, ["x://a.com/"], [("deny", "com", "/")])


def test_returns_one_verdict_per_duplicate_row_when_multiple_rules_match(spark):
    pages = spark.range(5000, numPartitions=7).selectExpr(
        "1L AS page_id", "'x://a.b/c' AS url"
    )
    rules = literal_frame(
        spark,
        [("allow", "b", ""), ("allow", "a.b", "/"), ("block", "a.b", "/")],
        RULES_SCHEMA,
    )
    assert classify_urls(pages, rules).groupBy("rule", "verdict").count().collect() == [
        ("a.b/", "block", 5000)
    ]


def test_canonicalisation_blocks_equivalent_forms_of_blocked_url(spark):
    expected = {
        "http://good.test@Bad.test.:8080/x/": ("bad.test", "/x/", "block"),
        "http://bad.test//./%78/a+b": ("bad.test", "/x/a+b", "block"),
        "http://bad.test/../y/%2e%2E/x/z/..": ("bad.test", "/x/", "block"),
        "http://bad.test/x/100%": ("bad.test", "/x/100%", "block"),
        "http://bad.test/x/../.y/.": ("bad.test", "/.y/", "allow"),
        "http://bad.test@good.test/x/": ("good.test", "/x/", "allow"),
        "http://[::1]:80?q": ("[::1]", "/", "allow"),
        None: ("", "/", "allow"),
    }
    result = collect_url_verdicts(
        spark, expected, [("block", "bad.test", "/x/")], canonical=True
    )
    assert [(row.host, row.path, row.verdict) for row in result] == list(
        expected.values()
    )


def test_read_rules_parses_plain_text_lists(spark, tmp_path):
    (tmp_path / "list").write_text(
        "# made up\r\nbad.test\r\n\r\n  other.test/a/b # why\r\n"
    )
    rules = read_rules(spark, str(tmp_path), "block").collect()
    assert rules == [("block", "bad.test", ""), ("block", "other.test", "/a/b")]
