"""URL filtering with allow and block rules, falling back to scores from the host link graph.

Trust propagates along links from trusted seeds as personalised PageRank (Gyöngyi et al., 2004).
Distrust propagates backward from blocked seeds (Krishnan and Raj, 2006), because a host controls
its outbound links but not its inbound links.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    regexp_extract_all,
    size,
    split,
    substring_index,
    when,
)

from wickline.llm.addresses import ascii_lower, url_host, url_path
from wickline.llm.tables import lookup_table
from wickline.workspace import materialize

RULE_SCHEMA = "host string, path string, verdict string"

_LINK_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)
_MAX_BROADCAST_HOSTS = 500_000


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = (),
    min_distrust: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Assign each page an "allow" or "block" ``verdict`` by rule, falling back to host scores.

    A host is a blocked seed if ``rules`` block most of its pages or its hostname contains a word in
    ``blocked_words``. Otherwise it is a trusted seed if the rules allow most of its pages. A host
    is blocked if its ``distrust`` is at least ``min_distrust`` and exceeds its ``trust``. Both
    scores are normalized to a mean of 1. The result also includes the ``match_rules`` columns.

    Pages without a host are allowed and their links are ignored. Every row gets a verdict
    regardless of its id, and links between two hosts are deduplicated across pages.
    """
    matched = materialize(match_rules(pages, rules))
    blocklist = lit(list(blocked_words)).cast("array<string>")
    has_blocked_word = arrays_overlap(split("host", "[^a-z]+"), blocklist)
    majority_sql = "2 * count_if(verdict = '{}') > count(*)".format
    seeds = (
        matched.where("host != ''")
        .groupBy("host")
        .agg(
            (~has_blocked_word & expr(majority_sql("allow"))).alias("trust"),
            (has_blocked_word | expr(majority_sql("block"))).alias("distrust"),
        )
    )
    host_scores = propagate_trust(extract_host_links(pages), seeds, damping, tolerance)
    is_blocked = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    return (
        matched.join(lookup_table(host_scores), "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict", coalesce("verdict", when(is_blocked, "block").otherwise("allow"))
        )
        .select(*matched.columns, "trust", "distrust")
    )


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    A rule (see ``RULE_SCHEMA``) matches its host and all subdomains by path prefix. The longest
    match wins, with ties resolved to "block". ``rule`` and ``verdict`` are null if nothing matches.
    Rules containing nulls are ignored.
    """
    url = col("url")
    parsed_urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    rules = rules.select(
        ascii_lower(col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    rule_sql = "struct(length(domain || path) AS length, verdict, domain || path AS rule, path)"
    rules_by_domain = rules.groupBy("domain").agg(
        expr(f"collect_set({rule_sql}) AS rules")
    )
    rules_by_host = (
        parsed_urls.select("host")
        .distinct()
        .withColumn("domain", explode(array_distinct(domains)))
        .join(lookup_table(rules_by_domain), "domain")
        .groupBy("host")
        .agg(flatten(collect_list("rules")).alias("rules"))
    )
    return (
        parsed_urls.join(lookup_table(rules_by_host), "host", "left")
        .withColumn(
            "best", expr("array_max(filter(rules, r -> startswith(path, r.path)))")
        )
        .select("page_id", "host", "path", "best.rule", "best.verdict")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``source`` and ``target`` host pairs of links, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN), 1))
    return (
        pages.select(
            url_host(col("url")).alias("source"), explode(targets).alias("target")
        )
        .withColumn("target", ascii_lower(col("target")))
        .where("source != '' AND source != target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Propagate ``trust`` and ``distrust`` from each ``host`` in ``seeds`` over ``links``.

    Each score is a personalised PageRank that restarts at the seeds, including from dangling nodes,
    normalized to a mean of 1 over all hosts. Mass is accumulated iteratively until the residual,
    as a fraction of the initial seed mass, is at most ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            f"need damping in [0, 1) and a tolerance above 0: {damping}, {tolerance}"
        )
    links = materialize(links)
    seeds = materialize(seeds)
    hosts = materialize(
        seeds.select("host")
        .union(links.selectExpr("explode(array(source, target))"))
        .distinct()
    )
    # Node ids hash the host and direction, so both random walks share each iteration's shuffle.
    forward_id = "xxhash64({}, true)".format
    backward_id = "xxhash64({}, false)".format
    edges = links.selectExpr(
        f"stack(2, {forward_id('source')}, {forward_id('target')}, "
        f"{backward_id('target')}, {backward_id('source')}) AS (node, next)"
    )
    out_degrees = lookup_table(edges.groupBy("node").agg(count("*").alias("degree")))
    edges = materialize(edges.join(out_degrees, "node"))
    frontier = seeds.selectExpr(
        f"stack(2, true, {forward_id('host')}, double(trust), "
        f"false, {backward_id('host')}, double(distrust)) AS (trusting, node, mass)"
    ).where("mass > 0")

    frontiers, mass_history = [], []
    while True:
        frontier_size, *masses = frontier.selectExpr(
            "count(*)", "sum(IF(trusting, mass, 0))", "sum(IF(trusting, 0, mass))"
        ).first()
        frontiers.append(frontier)
        mass_history.append([mass or 0.0 for mass in masses])
        if all(
            residual <= tolerance * initial
            for residual, initial in zip(mass_history[-1], mass_history[0])
        ):
            break
        frontier = materialize(
            edges.join(
                (
                    broadcast(frontier)
                    if frontier_size <= _MAX_BROADCAST_HOSTS
                    else frontier
                ),
                "node",
            )
            .groupBy("trusting", col("next").alias("node"))
            .agg(F.sum(damping * col("mass") / col("degree")).alias("mass"))
        )

    node_mass = (
        reduce(DataFrame.union, frontiers)
        .groupBy("node")
        .agg(F.sum("mass").alias("mass"))
    )
    node_mass = materialize(node_mass)
    host_count = hosts.count()
    for score_col, node_id, masses in zip(
        ("trust", "distrust"), (forward_id, backward_id), zip(*mass_history)
    ):
        scale = host_count / (sum(masses) or 1.0)
        hosts = (
            hosts.withColumn("node", expr(node_id("host")))
            .join(node_mass, "node", "left")
            .withColumn(score_col, coalesce(col("mass") * scale, lit(0.0)))
            .drop("node", "mass")
        )
    return hosts
