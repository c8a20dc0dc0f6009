"""URL classification by static rules, falling back to the labels of pages with similar paths.

Each host's paths form a prefix tree, built level by level. Variable segments become wildcards, and sibling branches
with statistically indistinguishable labels are merged. Each path then maps to a template, such as
``/{en,...}/tag/*/{number}``, which pools enough labels to classify it. Branches are rows, so no task holds a whole host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.llm.documents import lower_ascii
from runlake.operators.joins import adaptive_join
from runlake.session import reliable_checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Segments treated as variable based on their format alone, with or without a file extension.
_WILDCARD_PATTERNS = {
    "{number}": r"^\d[\d._-]*(\.[A-Za-z]{2,5})?\z",
    "{id}": r"^(?=\D*\d)[\da-fA-F-]{12,}(\.[A-Za-z]{2,5})?\z",
}
_PARENT_KEY = ["host", "template"]


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates. Each distinct path counts once.

    A segment stays literal if at least ``min_paths`` paths pass through it, and becomes ``*`` otherwise. Beyond ``depth``
    segments, a branch is expanded while at least ``min_paths`` paths continue in it; rarer suffixes collapse to ``**``.
    Siblings with at least ``min_labels`` labels each merge unless their good-page rates differ by more than ``max_z``
    standard errors. A template's purity is its good-page rate after adding ``smoothing`` pseudo-counts at its host's
    rate, which is smoothed towards the global rate in the same way. Templates below ``min_purity`` are blocked.
    """

    min_paths: int = 5
    depth: int = 6
    min_labels: int = 10
    max_z: float = 2.0
    smoothing: float = 10.0
    min_purity: float = 0.5


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end. Empty if absent."""
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end. Empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    labelled_df: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify ``pages`` (``page_id``, ``url``), using ``labelled_df`` (``url``, ``is_good``) as training data.

    Returns one row per page: ``page_id``, ``host``, ``path``, the matching ``rule`` (its host and path, or null),
    the ``verdict``, and the ``template`` with its ``purity``. The longest matching rule takes precedence, with
    block rules winning ties. If no rule matches, the template's purity determines the verdict.

    A URL that is null, empty or missing ``://`` has an empty host and path. URLs may be of any length. Null labels
    are ignored, and conflicting labels for a path are averaged. If there are no labels, every purity is 1.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    url_cols = (url_host("url").alias("host"), url_path("url").alias("path"))
    pages = pages.select("page_id", *url_cols).withColumn("shape", _path_shape())
    labels_df = labelled_df.select(
        *url_cols, F.col("is_good").cast("double").alias("good")
    )
    paths_df = labels_df.unionByName(
        pages.select("host", "path"), allowMissingColumns=True
    )
    paths_df = paths_df.groupBy("host", "path").agg(F.avg("good").alias("good"))
    shapes_df = paths_df.groupBy("host", _path_shape().alias("shape")).agg(
        F.count("*").alias("paths"),
        F.count("good").alias("labels"),
        F.zeroifnull(F.sum("good")).alias("good"),
    )
    scored_df = _join_lookup(
        pages,
        _with_purity(_with_template(shapes_df, settings), settings),
        ["host", "shape"],
        "page_id",
    )
    rule = _matching_rule(rules)
    template_verdict = F.when(F.col("purity") < settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce(rule["verdict"], template_verdict).alias("verdict")
    return scored_df.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "template",
        "purity",
    )


def _matching_rule(rules: Sequence[Rule]) -> Column:
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<name string, verdict string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    ):
        is_match = F.concat(F.lit("."), "host").endswith(
            f".{rule.host.lower()}"
        ) & F.col("path").startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        case_expr = case_expr.when(is_match, rule_struct)
    return case_expr


def _path_shape() -> Column:
    """Normalize the path to slash-joined segments, with numbers and ids replaced by wildcards."""

    def normalize_segment(segment: Column) -> Column:
        return F.coalesce(
            *(
                F.when(segment.rlike(pattern), wildcard)
                for wildcard, pattern in _WILDCARD_PATTERNS.items()
            ),
            segment,
        )

    return F.array_join(F.transform(_path_segments("path"), normalize_segment), "/")


def _path_segments(path_col: str) -> Column:
    return F.array_remove(F.split(path_col, "/"), "")


def _with_template(shapes_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add ``template`` by traversing all host trees breadth-first, consuming one segment of ``tail`` per level."""
    segment, finished_dfs = F.col("segment"), []
    frontier_df = shapes_df.withColumns(
        {"template": F.lit(""), "tail": _path_segments("shape")}
    )
    next_segment_cols = {
        "segment": F.get("tail", 0),
        "tail": F.slice("tail", 2, F.size("tail")),
    }
    for level in count():
        if level >= settings.depth:
            frontier_df = _compress_tails(
                reliable_checkpoint(frontier_df), settings.min_paths
            )
        frontier_df = reliable_checkpoint(frontier_df.withColumns(next_segment_cols))
        finished_dfs.append(frontier_df.filter(segment.isNull()))
        frontier_df = frontier_df.filter(segment.isNotNull())
        if frontier_df.isEmpty():
            break
        frontier_df = _join_lookup(
            frontier_df,
            _assign_branch_names(frontier_df, settings),
            [*_PARENT_KEY, "segment"],
            "shape",
        )
        branch_name = F.coalesce(
            "name", F.when(segment.isin("**", *_WILDCARD_PATTERNS), segment), F.lit("*")
        )
        frontier_df = frontier_df.withColumn(
            "template", F.concat("template", F.lit("/"), branch_name)
        ).drop("name")
    template_or_root = F.coalesce(F.nullif(F.col("template"), F.lit("")), F.lit("/"))
    return reduce(DataFrame.unionByName, finished_dfs).withColumn(
        "template", template_or_root
    )


def _compress_tails(frontier_df: DataFrame, min_paths: int) -> DataFrame:
    """Collapse the tails of rare branches to ``**``, and skip the common prefix of other branches' tails in one step."""
    has_tail = F.size("tail") > 0
    is_rare = F.sum("paths") < min_paths
    # The common prefix of the min and max tails is common to all tails. Its last segment is left for the traversal.
    segment_matches = F.zip_with(
        F.min("tail"), F.max("tail"), lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = F.array_position(F.array_append(segment_matches, False), False) - 1
    skip_count = (
        F.when(is_rare, 0)
        .otherwise(F.greatest(prefix_length - 1, F.lit(0)))
        .cast("int")
    )
    branches_df = (
        frontier_df.filter(has_tail)
        .groupBy(*_PARENT_KEY)
        .agg(is_rare.alias("is_rare"), skip_count.alias("passed"))
    )
    skip_count = F.when(has_tail, F.col("passed")).otherwise(0)
    remaining_tail = F.slice("tail", skip_count + 1, F.size("tail"))
    compressed_cols = {
        "template": F.concat_ws("/", "template", F.slice("tail", 1, skip_count)),
        "tail": F.when(has_tail & F.col("is_rare"), F.array(F.lit("**"))).otherwise(
            remaining_tail
        ),
    }
    return (
        _join_lookup(frontier_df, branches_df, _PARENT_KEY, "shape")
        .withColumns(compressed_cols)
        .drop("is_rare", "passed")
    )


def _assign_branch_names(frontier_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``name`` of each frequent branch: its own segment, or a name shared with similar siblings.

    Uses leader clustering: the sibling with the most labels absorbs all that are statistically similar, and the rest
    repeat. The iteration count depends on the number of clearly different purities among siblings, not on the fan-out.
    """
    branches_df = frontier_df.groupBy(*_PARENT_KEY, "segment").agg(
        F.sum("paths").alias("paths"), *_label_sums()
    )
    branches_df = reliable_checkpoint(
        branches_df.filter(F.col("paths") >= settings.min_paths)
    )
    names_df = branches_df.select(
        *_PARENT_KEY, F.lit(None).cast("string").alias("shared_name"), "segment"
    )
    shared_name = F.format_string("{%s,...}", "lead_segment")
    merged_segments = F.array("segment", "lead_segment")
    pending_df = branches_df.filter(F.col("labels") >= max(settings.min_labels, 1))
    while not pending_df.isEmpty():
        compared_df = reliable_checkpoint(
            _compare_with_lead_sibling(pending_df, settings.max_z)
        )
        names_df = names_df.union(
            compared_df.filter("is_alike").select(
                *_PARENT_KEY, shared_name, F.explode(merged_segments)
            )
        )
        pending_df = compared_df.filter("NOT is_alike").select(branches_df.columns)
    return names_df.groupBy(*_PARENT_KEY, "segment").agg(
        F.coalesce(F.max("shared_name"), F.col("segment")).alias("name")
    )


def _compare_with_lead_sibling(branches_df: DataFrame, max_z: float) -> DataFrame:
    """Z-test branches against their most-labelled sibling. Return the non-leads with ``lead_segment`` and ``is_alike``."""
    lead_struct = F.struct(
        *(F.col(name).alias(f"lead_{name}") for name in ("labels", "segment", "good"))
    )
    leads_df = (
        branches_df.groupBy(*_PARENT_KEY)
        .agg(F.max(lead_struct).alias("lead"))
        .select(*_PARENT_KEY, "lead.*")
    )
    labels, good, lead_labels, lead_good = map(
        F.col, ("labels", "good", "lead_labels", "lead_good")
    )
    pooled_rate = (good + lead_good) / (labels + lead_labels)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / labels + 1 / lead_labels)
    )
    non_leads_df = _join_lookup(branches_df, leads_df, _PARENT_KEY, "segment").filter(
        F.col("segment") != F.col("lead_segment")
    )
    return non_leads_df.withColumn(
        "is_alike",
        F.abs(good / labels - lead_good / lead_labels) <= max_z * standard_error,
    )


def _with_purity(shapes_df: DataFrame, settings: TreeSettings) -> DataFrame:
    def smooth_purity(prior: Column | float) -> Column:
        return (F.col("good") + settings.smoothing * prior) / (
            F.col("labels") + settings.smoothing
        )

    templates_df = reliable_checkpoint(
        shapes_df.groupBy(*_PARENT_KEY).agg(*_label_sums())
    )
    total_labels, total_good = templates_df.agg(*_label_sums()).first()
    hosts_df = templates_df.groupBy("host").agg(*_label_sums())
    hosts_df = hosts_df.select(
        "host",
        smooth_purity(total_good / total_labels if total_labels else 1.0).alias(
            "host_purity"
        ),
    )
    templates_df = _join_lookup(templates_df, hosts_df, ["host"], "template")
    purities_df = templates_df.select(
        *_PARENT_KEY, smooth_purity(F.col("host_purity")).alias("purity")
    )
    return _join_lookup(shapes_df, purities_df, _PARENT_KEY, "shape").select(
        "host", "shape", "template", "purity"
    )


def _label_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("labels", "good")]


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_col: str
) -> DataFrame:
    row_bytes = F.octet_length(F.concat_ws("", *lookup_df.columns)) + 8 * len(
        lookup_df.columns
    )
    return adaptive_join(
        df,
        reliable_checkpoint(lookup_df),
        join_keys,
        row_bytes=row_bytes,
        spread_by=salt_col,
    )
