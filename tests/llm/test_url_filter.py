import random

import numpy as np
import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows
from wickline.llm.queries import URL_RULES
from wickline.llm.url_filter import (
    RULE_SCHEMA,
    filter_urls,
    match_rules,
    propagate_trust,
)


def test_longest_matching_rule_takes_precedence(spark, at_scale):
    cases = [
        (
            "https://A.Example.ORG/en/12?x#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://org/", "org", "/", "org/", "allow"),
        ("http://a.org", "a.org", "", None, None),
        ("http://a.org?x=/es/", "a.org", "", None, None),
        ("http://a.org:80/", "a.org:80", "/", None, None),
        ("x?u=://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", "block"),
        ("http://a.net/", "a.net", "/", "net/", "block"),
        ("http:///fr/", "", "/fr/", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ] * 2
    extra_rules = [
        ("net", "/", "allow"),
        ("NET", "/", "block"),
        (None, "/", "block"),
        ("org", None, "x"),
    ]
    rules = spark.createDataFrame([*URL_RULES, *URL_RULES, *extra_rules], RULE_SCHEMA)
    pages = with_conflicting_columns(
        table(spark, "pages", [(None, case[0]) for case in cases])
    )
    columns = ("page_id", "host", "path", "rule", "verdict")
    expected = [dict(zip(columns, (None, *case[1:]))) for case in cases]
    assert_same_rows(match_rules(pages, rules), expected)


def test_trust_scores_match_personalized_pagerank(spark):
    rng = random.Random(0)
    num_hosts = 30
    damping = 0.5
    links = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(55)}
    seeds = np.array(
        [[rng.choice([0, 0, 0, 0.5, 1]) for _ in range(2)] for _ in range(num_hosts)]
    )
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1

    def compute_pagerank(adjacency, seeds):
        restart = seeds / seeds.sum()
        out_degrees = adjacency.sum(axis=1, keepdims=True)
        transitions = np.where(
            out_degrees > 0, adjacency / np.maximum(out_degrees, 1), restart
        )
        return num_hosts * np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T, (1 - damping) * restart
        )

    ranks = propagate_trust(
        spark.createDataFrame(
            [(str(src), str(dst)) for src, dst in links], ["source", "target"]
        ),
        spark.createDataFrame(
            [(str(host), *scores) for host, scores in enumerate(seeds.tolist())],
            ["host", "trust", "distrust"],
        ),
        damping,
        tolerance=1e-4,
    )
    _, trust, distrust = zip(*sorted(ranks.collect(), key=lambda row: int(row.host)))
    assert trust == pytest.approx(compute_pagerank(adjacency, seeds[:, 0]), abs=2e-3)
    assert distrust == pytest.approx(
        compute_pagerank(adjacency.T, seeds[:, 1]), abs=2e-3
    )


def test_hosts_are_blocked_for_outbound_but_not_inbound_links(spark):
    def make_page(url, *targets):
        return url, "".join(
            f"<A class=x HREF='{target}'>link</A>" for target in targets
        )

    verdicts = {
        make_page("http://bad.com/", "http://victim.net/"): "block",
        make_page(
            "http://funnel.net/", "//BAD.com/x", "/relative", "http://funnel.net/"
        ): "block",
        make_page("http://feeder.net/", "https://funnel.net?x"): "block",
        make_page("http://victim.net/"): "allow",
        make_page("http://my-casino7.net/"): "block",
        make_page("http://occasinot.net/"): "allow",
        make_page("http://good.org/", "http://press.net/"): "allow",
        make_page("http://press.net/", "http://bad.com/"): "allow",
        make_page(None, "http://bad.com/"): "allow",
        ("http://empty.net/", None): "allow",
        ("http://long.net/", "<a " * 100_000 + "><a href=//bad.com>"): "block",
    }
    rows = [(page_id, *page) for page_id, page in enumerate(verdicts)]
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("bad.com", "", "block")], RULE_SCHEMA
    )
    result = filter_urls(
        with_conflicting_columns(table(spark, "pages", rows * 2)), rules, ["casino"]
    )
    assert sorted(result.select("page_id", "verdict").collect()) == sorted(
        [*enumerate(verdicts.values())] * 2
    )
