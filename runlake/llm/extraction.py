"""Extract the main text of web pages using wrapper induction.

Each host gets one seed page per layout, and all of its pages are aligned with their seed. Aggregating the alignments
by host shows whether each seed node is constant (part of the template) or a variable slot, and how much prose each
slot holds. A wrapper consists of the constant nodes and the slot that contains the article.
Each page is aligned only with its seed, so the only per-host state a task needs is that host's seeds.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from runlake.llm.batches import map_batch_slices
from runlake.llm.dom import Node, match_trees, parse
from runlake.llm.urls import url_host
from runlake.operators.joins import adaptive_join
from runlake.session import reliable_checkpoint

_MIN_LAYOUT_SIMILARITY = 0.5
# Maximum number of layouts per host that one task compares. The rest are deferred to the next sampling round.
_LAYOUTS_AT_ONCE = 256
_SHINGLE_WORDS, _COPY_SHARE = 5, 0.8
# Minimum (count, fraction) of pages on which a node's text must match for it to be constant. A paragraph among
# variable ones can match by chance, or because articles quote each other, so it needs stricter thresholds.
_CONSTANT_THRESHOLDS = (2, 0.6)
_STRICT_CONSTANT_THRESHOLDS = (5, 0.9)
_PROSE_TAGS = {"", "p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
# Siblings with the same label are parts of the same text, unless the label is a generic layout container.
_LAYOUT_CONTAINER_PATTERN = re.compile(
    r"t\w+\..*|div\.((box|cell|col|column|container|grid|row|wrap|wrapper|\w)(-.*)?)?"
)


class Wrapper(NamedTuple):
    """A ``seed`` tree with the node numbers of its ``constant`` leaves and its content ``slot``."""

    seed: Node
    constant: frozenset[int] = frozenset()
    slot: int | None = None


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article text from each page's ``html``.

    Returns one row per input row: ``page_id``, ``url`` and ``text``, with one line per block. Character references
    are decoded, and whitespace within a block is collapsed to a single space. ``wrappers`` defaults to those induced
    from ``pages``. A page with no host or no matching wrapper has no known template, so its content slot is inferred
    from its own prose.

    Null or empty HTML and pages without an article produce empty text. Pages are parsed in full, regardless of
    length or malformed markup. Duplicates of a page do not cause its article to be treated as template text. Null
    ids, null URLs and duplicate rows are processed normally, other columns are ignored, and empty input produces
    empty output.
    """

    def extract_batch(rows: pa.RecordBatch) -> dict:
        texts = [
            _apply_wrapper(page, host_wrappers[index] if host_wrappers else None)
            for _, page, host_wrappers, index in _match_pages_to_wrappers(rows)
        ]
        return {"page_id": rows["page_id"], "url": rows["url"], "text": texts}

    joined = _join_wrappers(
        _with_host(pages),
        induce_wrappers(pages) if wrappers is None else wrappers,
        "left",
    )
    return map_batch_slices(
        joined, extract_batch, "page_id long, url string, text string", "html"
    )


def induce_wrappers(pages: DataFrame, *, seed_candidates: int = 8) -> DataFrame:
    """Return one row per ``host`` with its ``wrappers`` as JSON, which can be stored and reused on later crawls.

    Every layout shared by at least two pages of a host gets a seed, however rare it is. Up to ``seed_candidates``
    of its pages are sampled by hash, and the shortest becomes the seed because it is the cheapest to align with.
    Node statistics are then aggregated over all pages.
    """
    host_pages = _with_host(pages).filter(F.col("host") != "")
    seed_pages = (
        _select_seed_pages(host_pages, seed_candidates)
        .groupBy("host")
        .agg(F.to_json(F.collect_set("html")).alias("html"))
    )
    seeds = reliable_checkpoint(
        map_batch_slices(
            seed_pages, _parse_seeds, "host string, wrappers string", "html"
        )
    )

    count_columns = ("pages", "same", "prose")
    schema = "host string, seed int, node int, pages long, same long, prose long"
    node_stats = (
        map_batch_slices(
            _join_wrappers(host_pages, seeds, "inner"),
            _count_node_matches,
            schema,
            "html",
        )
        .groupBy("host", "seed", "node")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .groupBy("host")
        .agg(F.collect_list(F.struct("seed", "node", *count_columns)).alias("tallies"))
    )
    wrappers = map_batch_slices(
        seeds.join(node_stats, "host", "left"),
        _settle,
        "host string, wrappers string",
        "wrappers",
    )
    return reliable_checkpoint(wrappers)


def find_content_slot(node: Node, variable_chars: Callable[[Node], int]) -> Node:
    """Descend while a single child contains the article, scoring nodes by their amount of non-template prose."""
    while node.tag != "article" and (
        slots := [child for child in node.children if variable_chars(child) > 0]
    ):
        best = max(
            slots,
            key=lambda s: (
                s.has_article and s.has_headline,
                variable_chars(s) * (4 if s.has_article else 1),
            ),
        )
        siblings = [slot for slot in slots if slot is not best]
        if best.has_headline:
            is_fragment = (
                not best.has_article
                and not _LAYOUT_CONTAINER_PATTERN.fullmatch(best.label)
            )
            spans_siblings = is_fragment and any(
                slot.label == best.label for slot in siblings
            )
        elif best.has_article:
            spans_siblings = any(
                slot.has_article or slot.tag == "h1" for slot in siblings
            )
        else:
            spans_siblings = any(
                s.has_headline or s.tag in _PROSE_TAGS or s.label == best.label
                for s in siblings
            )
        if spans_siblings or not (
            best.has_article
            or (best.children and 2 * variable_chars(best) > variable_chars(node))
        ):
            break
        node = best
    return node


def _with_host(pages: DataFrame) -> DataFrame:
    html = F.coalesce("html", F.lit("")).alias("html")
    return pages.select(
        F.col("page_id").cast("long"), "url", url_host("url").alias("host"), html
    )


def _select_seed_pages(host_pages: DataFrame, num_candidates: int) -> DataFrame:
    """Select a seed page per host and layout. Sampling uses page hashes, so only the selected pages carry HTML."""
    hashed_pages = host_pages.select(
        "host", "html", F.xxhash64("page_id", "url", "html").alias("lot")
    )
    layouts = (
        map_batch_slices(
            hashed_pages,
            _compute_layout_features,
            "host string, lot long, length long, paths array<long>",
            "html",
        )
        .filter(F.size("paths") > 0)
        .groupBy("host", "paths", F.pmod("lot", num_candidates))
        .agg(
            F.count("*").alias("pages"),
            F.min("lot").alias("lot"),
            F.min_by("length", "lot").alias("length"),
        )
        .groupBy("host", "paths")
        .agg(
            F.sum("pages").alias("pages"),
            F.min(F.struct("length", "lot"))["lot"].alias("lot"),
        )
    )
    seed_hashes = reliable_checkpoint(
        _sample_seed_layouts(reliable_checkpoint(layouts))
    )
    return adaptive_join(
        hashed_pages,
        seed_hashes,
        ["lot"],
        row_bytes=8,
        spread_by="html",
        how="left_semi",
    )


def _sample_seed_layouts(layouts: DataFrame) -> DataFrame:
    """Sample seeds from the unmatched layouts until none remain. Seeds that match only their own page are dropped."""

    def matches_seed(seed: Column) -> Column:
        overlap = F.size(F.array_intersect("paths", seed["paths"]))
        return overlap > _MIN_LAYOUT_SIMILARITY * (
            F.size("paths") + F.size(seed["paths"]) - overlap
        )

    unmatched = layouts = reliable_checkpoint(_drop_outlier_layouts(layouts))
    seed_hashes = layouts.select("lot").limit(0)
    schema = "host string, seeds array<struct<lot long, paths array<long>>>"
    most_common = F.max(F.struct("pages", "lot", "paths")).alias("layout")
    row_bytes = F.size(F.flatten("seeds.paths")) * 8 + F.size("seeds") * 48
    while not unmatched.isEmpty():
        sampled = unmatched.groupBy("host", F.pmod("lot", _LAYOUTS_AT_ONCE)).agg(
            most_common
        )
        sampled = sampled.groupBy("host").agg(
            F.sort_array(F.collect_list("layout"), asc=False).alias("layouts")
        )
        seeds = reliable_checkpoint(
            map_batch_slices(sampled, _choose_seeds, schema, "layouts")
        )
        joined = adaptive_join(
            layouts, seeds, ["host"], row_bytes=row_bytes, spread_by="lot", how="inner"
        )
        matched = reliable_checkpoint(
            joined.select(
                "lot",
                "pages",
                F.explode(F.filter("seeds", matches_seed)["lot"]).alias("seed"),
            )
        )
        shared_seeds = (
            matched.groupBy("seed")
            .agg(F.sum("pages").alias("pages"))
            .filter(F.col("pages") > 1)
        )
        seed_hashes = seed_hashes.union(shared_seeds.select("seed"))
        unmatched = reliable_checkpoint(unmatched.join(matched, "lot", "left_anti"))
    return seed_hashes


def _drop_outlier_layouts(layouts: DataFrame) -> DataFrame:
    """Drop layouts that share too few paths with the rest of their host to match any other page on it."""
    by_path = layouts.select(
        "host", "lot", "pages", F.explode("paths").alias("path")
    ).groupBy("host", "path")
    unique_paths = by_path.agg(
        F.sum("pages").alias("pages"), F.min("lot").alias("lot")
    ).filter(F.col("pages") == 1)
    with_counts = layouts.join(
        unique_paths.groupBy("lot").agg(F.count("*").alias("own")), "lot", "left"
    )
    return with_counts.filter(
        F.size("paths") - F.zeroifnull("own") > _MIN_LAYOUT_SIMILARITY * F.size("paths")
    ).drop("own")


def _join_wrappers(pages: DataFrame, wrappers: DataFrame, how: str) -> DataFrame:
    return adaptive_join(
        pages,
        wrappers,
        ["host"],
        row_bytes=F.octet_length("wrappers"),
        spread_by="page_id",
        how=how,
    )


def _layout(node: Node, parent_path: str = "") -> set[str]:
    """Return the label paths of a tree's nodes, excluding prose nodes and the descendants of articles."""
    path = f"{parent_path}/{node.label}"
    children = (
        child
        for child in node.children
        if node.tag != "article" and child.tag not in _PROSE_TAGS
    )
    return {path}.union(*(_layout(child, path) for child in children))


def _jaccard_similarity(seed_layout: set[str], page_layout: set[str]) -> float:
    return len(seed_layout & page_layout) / len(seed_layout | page_layout)


def _deserialize_wrappers(text: str | None) -> list[Wrapper]:
    records = json.loads(text or "[]")
    return [
        Wrapper(Node.from_lists(seed), frozenset(constant), slot)
        for seed, constant, slot in records
    ]


def _serialize_wrappers(wrappers: list[Wrapper]) -> str:
    return json.dumps(
        wrappers, default=sorted, ensure_ascii=False, separators=(",", ":")
    )


def _match_pages_to_wrappers(
    rows: pa.RecordBatch,
) -> Iterator[tuple[str, Node, list[Wrapper], int]]:
    """Yield each page's host, its tree, the host's wrappers (empty if none match) and the index of the best match."""
    cache = {}
    for host, html, wrappers_json in zip(
        rows["host"].to_pylist(), rows["html"].to_pylist(), rows["wrappers"]
    ):
        if host not in cache:
            host_wrappers = _deserialize_wrappers(wrappers_json.as_py())
            cache[host] = host_wrappers, [
                _layout(wrapper.seed) for wrapper in host_wrappers
            ]
        (host_wrappers, seed_layouts), page = cache[host], parse(html)
        page_layout = _layout(page)
        similarities = [
            _jaccard_similarity(seed_layout, page_layout)
            for seed_layout in seed_layouts
        ] or [0]
        yield host, page, (
            host_wrappers if max(similarities) > _MIN_LAYOUT_SIMILARITY else []
        ), similarities.index(max(similarities))


def _compute_layout_features(rows: pa.RecordBatch) -> dict:
    """Compute each page's HTML length and layout path hashes. Pages without prose have no paths."""
    html_docs = rows["html"].to_pylist()
    layouts = (_layout(page) if page.prose else () for page in map(parse, html_docs))
    path_hashes = [
        sorted({xxh3_64_intdigest(path.encode()) - 2**63 for path in layout})
        for layout in layouts
    ]
    return {
        "host": rows["host"],
        "lot": rows["lot"],
        "length": list(map(len, html_docs)),
        "paths": path_hashes,
    }


def _choose_seeds(rows: pa.RecordBatch) -> dict:
    """Greedily select each host's seeds, skipping layouts that are similar to one already selected."""
    seeds_per_host = []
    for layouts in rows["layouts"].to_pylist():
        seeds = {}
        for layout in layouts:
            paths = set(layout["paths"])
            if all(
                _jaccard_similarity(seed, paths) <= _MIN_LAYOUT_SIMILARITY
                for seed in seeds.values()
            ):
                seeds[layout["lot"]] = paths
        seeds_per_host.append(
            [
                {"lot": page_hash, "paths": list(paths)}
                for page_hash, paths in seeds.items()
            ]
        )
    return {"host": rows["host"], "seeds": seeds_per_host}


def _parse_seeds(rows: pa.RecordBatch) -> dict:
    seeds_per_host = (
        sorted(json.loads(pages_json)) for pages_json in rows["html"].to_pylist()
    )
    return {
        "host": rows["host"],
        "wrappers": [
            _serialize_wrappers([Wrapper(parse(html)) for html in seeds])
            for seeds in seeds_per_host
        ],
    }


def _count_node_matches(rows: pa.RecordBatch) -> dict:
    """For each seed node, count the other pages that contain it, those with identical text, and their prose length."""
    page_counts = Counter()
    same_text_counts = Counter()
    prose_chars = Counter()
    for host, page, host_wrappers, seed_index in _match_pages_to_wrappers(rows):
        if host_wrappers and not _is_near_duplicate(
            host_wrappers[seed_index].seed, page
        ):
            for seed_node, page_node in match_trees(
                host_wrappers[seed_index].seed, page
            )[1]:
                key = (host, seed_index, seed_node.number)
                page_counts[key] += 1
                same_text_counts[key] += seed_node.text == page_node.text
                prose_chars[key] += page_node.prose
    key_columns = {
        name: [key[i] for key in page_counts]
        for i, name in enumerate(("host", "seed", "node"))
    }
    return key_columns | {
        "pages": list(page_counts.values()),
        "same": list(same_text_counts.values()),
        "prose": list(prose_chars.values()),
    }


def _is_near_duplicate(seed: Node, page: Node) -> bool:
    """Check whether the two articles share most of their word shingles, in which case the page adds no information."""
    articles = [
        [
            leaf.text
            for leaf in find_content_slot(tree, lambda node: node.prose).leaves()
        ]
        for tree in (seed, page)
    ]
    if set(articles[0]).isdisjoint(articles[1]):
        return False
    seed_shingles, page_shingles = map(_shingles, articles)
    return len(seed_shingles & page_shingles) >= _COPY_SHARE * len(
        seed_shingles | page_shingles
    )


def _shingles(blocks: list[str]) -> set[tuple[str, ...]]:
    words = " ".join(blocks).split()
    return set(
        zip(*(words[offset:] for offset in range(min(_SHINGLE_WORDS, len(words)))))
    )


def _settle(rows: pa.RecordBatch) -> dict:
    serialized = []
    for wrappers_json, node_stats in zip(
        rows["wrappers"].to_pylist(), rows["tallies"].to_pylist()
    ):
        host_wrappers = [
            _build_wrapper(
                wrapper.seed,
                {
                    stats["node"]: stats
                    for stats in node_stats or ()
                    if stats["seed"] == seed_index
                },
            )
            for seed_index, wrapper in enumerate(_deserialize_wrappers(wrappers_json))
        ]
        serialized.append(_serialize_wrappers(host_wrappers))
    return {"host": rows["host"], "wrappers": serialized}


def _build_wrapper(seed: Node, node_stats: dict[int, dict]) -> Wrapper:
    constant_ids = set()
    variable_chars = {}
    empty_stats = {"pages": 0, "same": 0, "prose": 0}

    def is_constant(leaf: Node, min_pages: int, min_fraction: float) -> bool:
        stats = node_stats.get(leaf.number, empty_stats)
        return bool(leaf.text) and stats["same"] + 1 >= max(
            min_pages, min_fraction * (stats["pages"] + 1)
        )

    def mark_constant_nodes(node: Node, thresholds: tuple[int, float]) -> int:
        """Record the constant nodes in this subtree and return their total prose length across all pages."""
        total_chars = node.prose + node_stats.get(node.number, empty_stats)["prose"]
        if is_constant(node, *thresholds):
            constant_ids.add(node.number)
            constant_chars = total_chars
        else:
            variable_labels = {
                c.label
                for c in node.children
                if c.tag in _PROSE_TAGS and not is_constant(c, *_CONSTANT_THRESHOLDS)
            }
            constant_chars = 0
            for child in node.children:
                in_variable_text = (
                    node.tag == "article"
                    or child.label in variable_labels
                    or (variable_labels and child.tag == "h1")
                )
                constant_chars += mark_constant_nodes(
                    child,
                    _STRICT_CONSTANT_THRESHOLDS if in_variable_text else thresholds,
                )
        variable_chars[node.number] = total_chars - constant_chars
        return constant_chars

    mark_constant_nodes(seed, _CONSTANT_THRESHOLDS)
    return Wrapper(
        seed,
        frozenset(constant_ids),
        find_content_slot(seed, lambda node: variable_chars[node.number]).number,
    )


def _apply_wrapper(page: Node, wrapper: Wrapper | None) -> str:
    template_ids, slot = set(), None
    for seed_node, page_node in match_trees(wrapper.seed, page)[1] if wrapper else ():
        if seed_node.number in wrapper.constant and seed_node.text == page_node.text:
            template_ids.add(page_node.number)
        if (
            seed_node.number == wrapper.slot
            and page_node.has_article == page.has_article
        ):
            slot = page_node
    if slot is None:
        slot = find_content_slot(
            page,
            lambda node: sum(
                leaf.prose for leaf in node.leaves() if leaf.number not in template_ids
            ),
        )
    return "\n".join(
        leaf.text for leaf in slot.leaves() if leaf.number not in template_ids
    )
