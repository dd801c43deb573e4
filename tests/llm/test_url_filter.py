import hashlib
import re
from itertools import count, product

from quayside.llm.url_filter import evaluate_urls
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import PAGES_SCHEMA, table

RULES_SCHEMA = "host string, path string, verdict string"


def evaluate_url_rules(url, rules):
    schemeless_url = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", schemeless_url)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


def test_url_verdicts_match_brute_force(spark, as_if_huge):
    rules = [
        ("org", "/", "allow"),
        ("example.org", "/es/", "block"),
        ("example.org", "/en/1", "block"),
        ("a.example.org", "/en", "allow"),
        ("a.example.org", "/es/free", "allow"),
        ("test", "", "block"),
        ("test", "", "allow"),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
        ("or", "g/", "block"),
    ]
    hosts = [
        "example.org",
        "A.Example.ORG",
        "badexample.org",
        "org",
        "example.org:80",
        "É.test",
        "",
    ]
    hosts.append("a." * 5000 + "org")
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/12?x",
        "/es/free#y",
        "?/es/",
        "/é\n" + "/x" * 20_000,
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    pages = list(
        enumerate([*urls, None, "", "example.org/es/", "a/?to=b://example.org/es/"])
    )
    pages += [pages[3], (None, urls[3]), (None, None), (3, urls[1])]

    rules_df = table(spark, RULES_SCHEMA, rules * 2 + invalid_rules)
    result_df = evaluate_urls(
        table(spark, PAGES_SCHEMA, [(*page, None) for page in pages]), rules_df
    )
    assert to_multiset(result_df) == to_multiset(
        [(page_id, *evaluate_url_rules(url, rules), url) for page_id, url in pages]
    )


def test_hash_prefix_collision_does_not_match_rule(spark):
    hosts_by_prefix = {}
    for i in count():
        host = f"h{i}.test"
        colliding_host = hosts_by_prefix.setdefault(
            hashlib.sha256(f"{host}/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, f"http://{host}/", None), (2, f"http://{colliding_host}/", None)],
    )
    result_df = evaluate_urls(
        pages_df, create_df(spark, RULES_SCHEMA, [(host.upper(), "/", "block")])
    )
    assert to_multiset(result_df.select("page_id", "verdict")) == to_multiset(
        [(1, "block"), (2, "allow")]
    )


def test_empty_tables(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [(1, "http://a.org/", None)])
    rules_df = create_df(spark, RULES_SCHEMA, [("org", None, "allow")])
    assert evaluate_urls(pages_df.limit(0), rules_df).isEmpty()
    assert (
        evaluate_urls(pages_df, rules_df.limit(0), default="block").first().verdict
        == "block"
    )
