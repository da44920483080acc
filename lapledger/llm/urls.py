"""URL filtering with explicit allow/block rules and a path template tree, using only DataFrame functions.

Each host's paths form a tree. Segments that vary from page to page become wildcards, and sibling branches
whose labels don't differ significantly are merged. A URL's template is its path through the resulting tree.
A template is blocked if its smoothed rate of bad pages reaches a threshold. Smoothing prevents either a few
labels or the host's other sections from determining the verdict alone.

URLs are pre-aggregated to counts per route before any other grouping, so a huge host never lands in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from lapledger.operators.joins import lookup_join
from lapledger.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Patterns for page-specific identifiers in a path, and the wildcards that replace them.
_VARIABLE_PARTS = (
    (
        r"(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)(?![0-9a-z])",
        "{id}",
    ),
    (r"[0-9]+", "{n}"),
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching paths that start with ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for building and scoring the template tree.

    A segment with fewer than ``min_pages`` pages for its host and depth becomes a wildcard. A branch stays separate
    if its bad-page rate is at least ``min_z`` standard errors from its siblings'. A template's purity is its bad-page
    rate after adding ``smoothing`` pseudo-counts at the host's rate, which is itself smoothed towards ``prior``.
    """

    min_pages: int = 5
    min_z: float = 2.0
    smoothing: float = 5.0
    prior: float = 0.2
    reject_from: float = 0.6


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?``, ``#`` or the end; empty if the URL is null or lacks ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules take precedence in a tie."""
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _normalize_path(path: Column) -> Column:
    for pattern, wildcard in _VARIABLE_PARTS:
        path = regexp_replace(path, pattern, wildcard)
    return path


def _sum_columns(*names: str, prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in names]


def _explode_segments(routes: DataFrame, column: str) -> DataFrame:
    return routes.select("*", posexplode(split(column, "/")).alias("depth", "segment"))


def _build_templates(segments: DataFrame, replacement: Column) -> DataFrame:
    """Return each route's counts and its ``template``, built by replacing every non-empty segment."""
    segment = when(col("segment") == "", "").otherwise(replacement)
    sorted_segments = sort_array(
        collect_list(struct("depth", segment.alias("segment")))
    )
    return segments.groupBy("route_id", "host", "labelled", "bad").agg(
        array_join(sorted_segments["segment"], "/").alias("template")
    )


def _generalise_rare_segments(routes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Replace low-frequency segments, such as names and titles, with wildcards."""
    segments = _explode_segments(routes, "route").drop("route")
    segment_key = ["host", "depth", "segment"]
    support = segments.groupBy(*segment_key).agg(*_sum_columns("pages", prefix="all_"))
    replacement = when(
        col("all_pages") >= settings.min_pages, col("segment")
    ).otherwise("*")
    return _build_templates(lookup_join(segments, support, segment_key), replacement)


def _compare_siblings(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Flag a branch as ``alike`` if a two-proportion z-test cannot distinguish it from the rest of its ``pool``."""
    key = ["host", "parent", "pool"]
    n = col("labelled").cast("double")
    n_total = col("all_labelled")
    p_pooled = col("all_bad") / n_total
    z = try_divide(
        F.abs(col("bad") - p_pooled * n),
        sqrt(p_pooled * (1 - p_pooled) * n * (1 - n / n_total)),
    )
    joined = lookup_join(
        branches,
        branches.groupBy(*key).agg(*_sum_columns("labelled", "bad", prefix="all_")),
        key,
    )
    is_similar = (n < n_total) & (zeroifnull(z) < settings.min_z)
    return joined.withColumn("alike", is_similar).drop("all_labelled", "all_bad")


def _merge_similar_branches(routes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Merge statistically similar sibling branches into ``*``.

    The remaining branches are bucketed by percentage of bad pages (``*0``, ``*25`` and so on) and merged if
    similar within their bucket. Unlabelled branches cannot be tested, so they stay separate.
    """
    parent = call_function("substring_index", col("template"), lit("/"), col("depth"))
    segments = (
        _explode_segments(routes, "template")
        .withColumn("parent", xxhash64("depth", parent))
        .drop("template")
    )
    branch_key = ["host", "parent", "segment"]
    branches = (
        segments.groupBy(*branch_key)
        .agg(*_sum_columns("labelled", "bad"))
        .where(col("labelled") > 0)
    )
    siblings = _compare_siblings(branches.withColumn("pool", lit("*")), settings)
    bucket = concat(
        lit("*"), 25 * F.round(4 * col("bad") / col("labelled")).cast("int")
    )
    pools = _compare_siblings(
        materialize(
            siblings.withColumn("pool", when(col("alike"), "*").otherwise(bucket))
        ),
        settings,
    )
    merges = pools.where("alike").select(*branch_key, "pool")
    return _build_templates(
        lookup_join(segments, merges, branch_key, "left"), coalesce("pool", "segment")
    )


def _compute_purities(routes: DataFrame, settings: TreeSettings) -> DataFrame:
    def smooth_rate(bad: Column, labelled: Column, prior: Column | float) -> Column:
        rate = try_divide(
            bad + settings.smoothing * prior, labelled + settings.smoothing
        )
        return coalesce(rate, lit(prior))

    templates = routes.groupBy("host", "template").agg(*_sum_columns("labelled", "bad"))
    hosts = routes.groupBy("host").agg(
        smooth_rate(F.sum("bad"), F.sum("labelled"), settings.prior).alias("host_share")
    )
    purity = smooth_rate(col("bad"), col("labelled"), col("host_share"))
    return lookup_join(templates, hosts, ["host"]).select(
        "host", "template", purity.alias("purity")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, and ``bad``: true, false, or null if unlabelled).

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` or null, the ``verdict``, and the URL's
    ``template`` and its ``purity``. A matching rule takes precedence. Otherwise the URL is blocked if its
    purity is at least ``settings.reject_from``.

    URLs that are null or lack ``://`` get an empty host and path, and are classified as one group. A host without
    labels uses the prior as its purity. Duplicate rows and null ids are counted and classified like any other row.
    """
    parsed = pages.select(
        "page_id",
        "bad",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    normalized = parsed.withColumn("route", _normalize_path(col("path"))).withColumn(
        "route_id", unhex(md5(concat("host", "route")))
    )
    counts = (
        count("*").alias("pages"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    routes = materialize(normalized.groupBy("route_id", "host", "route").agg(*counts))
    templated = materialize(
        _merge_similar_branches(
            materialize(_generalise_rare_segments(routes, settings)), settings
        )
    )
    scored_routes = lookup_join(
        templated, _compute_purities(templated, settings), ["host", "template"]
    )

    tree_verdict = when(col("purity") >= settings.reject_from, BLOCK).otherwise(ALLOW)
    scored_pages = lookup_join(
        normalized,
        scored_routes.select("route_id", "template", "purity"),
        ["route_id"],
        "left",
    )
    return scored_pages.withColumn("fitting", _match_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("fitting.name").alias("rule"),
        coalesce("fitting.verdict", tree_verdict).alias("verdict"),
        "template",
        "purity",
    )
