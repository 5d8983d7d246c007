"""URL filtering: explicit rules first, then per-host path templates learned from labelled pages.

A host's paths form a tree with one level per segment. The tree is generalised in three steps:

1. Numbers and IDs inside a segment are replaced with ``<n>`` and ``<id>``.
2. A segment that is rare for its host and depth, such as a title or username, is replaced with ``*``.
3. Sibling branches are merged into ``*`` if their bad-page rate is close to their parent's, or not significantly
   different. The others are merged with siblings that have a similar rate, as ``{first..last}``.

A template is blocked if its bad-page rate remains high after smoothing towards the host's rate, which is itself
smoothed towards the global rate. Each step is a Spark SQL aggregation or join over all depths at once, and no step
collects all of a host's URLs in one place.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandstand.llm.frames import (
    pack_passthrough_columns,
    bind_once,
    materialize,
    materialize_result,
    text_or_empty,
)
from grandstand.plans.joins import join_aggregate

VERDICT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")

_ID_PATTERN = r"(?<![0-9A-Za-z])(?:\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}+)(?![0-9A-Za-z])"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>"
_PARENT_NODE_KEY = ["host", "depth", "parent"]
_PURITY_BANDS = 5


@dataclass(frozen=True)
class Rule:
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for inferring and blocking path templates.

    A segment stays literal if it occurs in at least ``min_urls`` URLs. A branch differs from its parent if their
    rates are more than ``significance`` standard errors apart. Smoothing adds ``prior_pages`` pseudo-counts at the
    parent level's rate, and a template is blocked if its smoothed rate is at least ``block_purity``.
    """

    min_urls: int = 5
    significance: float = 3.0
    prior_pages: float = 8.0
    block_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
    url_col: str = "url",
) -> DataFrame:
    """Add the ``VERDICT_COLUMNS`` to every row of ``pages``, replacing any existing columns with those names.

    ``is_bad`` is the label, null for unlabelled pages. The longest matching ``rule`` applies, and block wins ties.
    If none matches, ``verdict`` is block when the ``purity`` of the URL's ``template`` reaches the threshold, and allow
    otherwise. The host is the ASCII-lowercased text from the first ``://`` to a ``/``, ``?`` or ``#``, and the path
    runs from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Path depth is unlimited
    and rows are not deduplicated. Without labels no template is blocked, and empty input gives empty output.
    """
    url = text_or_empty(url_col)
    host = F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    parsed = (
        pages.select(
            pack_passthrough_columns(pages.columns, VERDICT_COLUMNS),
            host.alias("host"),
            path.alias("path"),
            is_bad.alias("label"),
        )
        .withColumn(
            "shape",
            F.regexp_replace(
                F.regexp_replace("path", _ID_PATTERN, "<id>"), "[0-9]+", "<n>"
            ),
        )
        .withColumn("route", F.unhex(F.sha1(F.concat("host", "shape"))))
    )
    scored = parsed.join(_score_routes(parsed, settings), "route")
    rule = _longest_matching_rule(rules)
    template_verdict = F.when(
        F.col("purity") >= settings.block_purity, "block"
    ).otherwise("allow")
    classified = scored.withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], template_verdict)}
    )
    return classified.select("row.*", *VERDICT_COLUMNS)


def looks_like_junk(html: Column) -> Column:
    """Heuristically label a fetched page: true if its visible text has a high ratio of uppercase letters or symbols.

    Intended for unlabelled pages. Returns null if the page has too little text.
    """

    def is_junk(text: Column) -> Column:
        n_symbols = F.regexp_count(text, F.lit(r"&(?:amp|lt|gt);|(?<!&)#|[*$%|]"))
        n_capitals = F.regexp_count(text, F.lit(r"\p{Lu}"))
        return F.when(
            F.length(text) >= 100,
            (n_symbols > 0.05 * F.length(text)) | (n_capitals > 0.4 * F.length(text)),
        )

    return bind_once(F.regexp_replace(html, _MARKUP_PATTERN, ""), is_junk)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.name), rule.verdict == "block"),
            reverse=True,
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


@materialize_result("judged-routes")
def _score_routes(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Compute the ``template`` and ``purity`` of each ``route`` (a host plus a path with numbers and IDs masked)."""
    route_counts = urls.groupBy("route", "host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("label").alias("labelled"),
        F.count_if("label").alias("bad"),
    )
    routes = materialize(route_counts, "url-routes")
    templates = routes.join(_infer_templates(routes, settings), "route", "left").fillna(
        "", "template"
    )
    return _with_template_purity(
        materialize(templates.drop("shape"), "url-templates"), settings
    )


def _label_sums(df: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(prefix + name) for name in ("labelled", "bad")]
    )


def _build_path_tree(routes: DataFrame, min_urls: int) -> DataFrame:
    """Return one row per route and depth, with its ``segment`` (or a wildcard) and its ancestor hash as ``parent``."""
    segments = F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    exploded = routes.select(
        "route", "host", "urls", "labelled", "bad", segments
    ).filter(F.col("depth") > 0)
    join_keys = ["host", "depth", "segment"]
    with_support = join_aggregate(
        exploded,
        exploded.groupBy(*join_keys).agg(F.sum("urls").alias("support")),
        join_keys,
    )
    masked = with_support.withColumn(
        "segment", F.when(F.col("support") >= min_urls, F.col("segment")).otherwise("*")
    )
    ancestor_window = (
        Window.partitionBy("route")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return masked.withColumn(
        "parent",
        F.nvl(
            F.bit_xor(F.xxhash64("depth", "segment")).over(ancestor_window), F.lit(0)
        ),
    )


def _merge_branches(tree: DataFrame, significance: float) -> DataFrame:
    """Merge sibling branches with similar bad-page rates and return each branch's merged ``name``."""
    branches = join_aggregate(
        _label_sums(tree, [*_PARENT_NODE_KEY, "segment"]),
        _label_sums(tree, _PARENT_NODE_KEY, "fork_"),
        _PARENT_NODE_KEY,
    )
    n_labelled = F.col("labelled")
    n_bad = F.col("bad")
    parent_rate = F.try_divide("fork_bad", "fork_labelled")
    # Variance of the bad-page count when sampling this many of the parent's pages without replacement.
    variance = (
        n_labelled
        * parent_rate
        * (1 - parent_rate)
        * (1 - F.try_divide(n_labelled, "fork_labelled"))
    )
    is_significant = F.abs(
        n_bad - n_labelled * parent_rate
    ) - 0.5 > significance * F.sqrt(variance)
    branch_band, parent_band = (
        F.round(_PURITY_BANDS * rate)
        for rate in (F.try_divide(n_bad, n_labelled), parent_rate)
    )
    band = F.when(is_significant, F.nullif(branch_band, parent_band))
    banded = branches.withColumn("band", F.nvl(band, F.lit(-1)))
    first, last = F.min("segment"), F.max("segment")
    name = (
        F.when(first == last, first)
        .when(F.col("band") < 0, "*")
        .otherwise(F.format_string("{%s..%s}", first, last))
    )
    band_names = banded.groupBy(*_PARENT_NODE_KEY, "band").agg(name.alias("name"))
    return join_aggregate(banded, band_names, [*_PARENT_NODE_KEY, "band"]).select(
        *_PARENT_NODE_KEY, "segment", "name"
    )


def _infer_templates(routes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Infer the ``template`` of each route with a non-empty path."""
    tree = materialize(_build_path_tree(routes, settings.min_urls), "url-tree")
    segments = join_aggregate(
        tree,
        _merge_branches(tree, settings.significance),
        [*_PARENT_NODE_KEY, "segment"],
    )
    names = F.sort_array(F.collect_list(F.struct("depth", "name")))["name"]
    return segments.groupBy("route").agg(
        F.concat(F.lit("/"), F.array_join(names, "/")).alias("template")
    )


def _with_template_purity(routes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each route with its ``template`` and that template's smoothed bad-page rate as ``purity``."""

    def smoothed_rate(prefix: str, prior: Column | float) -> Column:
        n_bad = F.col(f"{prefix}bad")
        n_labelled = F.col(f"{prefix}labelled")
        return F.try_divide(
            n_bad + settings.prior_pages * prior, n_labelled + settings.prior_pages
        )

    global_rate = (
        routes.agg(F.try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
    )
    counts = join_aggregate(
        _label_sums(routes, ["host", "template"]),
        _label_sums(routes, ["host"], "host_"),
        ["host"],
    )
    purities = counts.select(
        "host",
        "template",
        smoothed_rate("", smoothed_rate("host_", global_rate)).alias("purity"),
    )
    return join_aggregate(routes, purities, ["host", "template"]).select(
        "route", "template", "purity"
    )
