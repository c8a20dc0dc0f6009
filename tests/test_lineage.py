"""Tests that compare the lineage jobs with a brute-force reference on graphs spanning many blocks."""

import json
import math
import random
from collections import Counter, defaultdict
from functools import cache
from unittest import mock

import pyarrow as pa
import pytest

from runlake.operators.graph import in_block, paths, search
from runlake.operators.graph.blocks import BLOCK_LINKS_SETTING, compute_block_count
from runlake.plans.lineage import dependencies
from tests.support.build import LARGE_SCALE_CONF, make_df, read_export, settings
from tests.support.compare import assert_same_rows
from tests.support.memory import measure_peak_bytes_per_row


class ReferenceGraph:
    def __init__(self, operations):
        self.operations = {
            row["id"]: defaultdict(lambda: None, row) for row in operations
        }
        self.links = {
            node: self._targets(row["dependencies"])
            for node, row in self.operations.items()
        }

    def _targets(self, dependencies_json):
        try:
            parsed = json.loads(dependencies_json)
        except (TypeError, ValueError):
            return set()
        return (
            {x for x in parsed if isinstance(x, str) and x in self.operations}
            if isinstance(parsed, list)
            else set()
        )

    def column(self, node, name):
        return self.operations[node][name]

    @cache
    def hops_from(self, start):
        """Return the minimum hop count (at least one) from ``start`` to each reachable node."""
        hops, frontier, distance = {}, {start}, 0
        while frontier:
            distance += 1
            frontier = {
                target for node in frontier for target in self.links[node]
            } - hops.keys()
            hops |= dict.fromkeys(frontier, distance)
        return hops

    def longest(self, weight_fn):
        """Return the longest weighted path length from each node that cannot reach a cycle."""
        acyclic_nodes = [
            n
            for n in self.links
            if not any(other in self.hops_from(other) for other in self.hops_from(n))
        ]
        lengths = {}
        for node in sorted(acyclic_nodes, key=lambda n: len(self.hops_from(n))):
            lengths[node] = weight_fn(node) + max(
                (lengths[target] for target in self.links[node]), default=0
            )
        return lengths


def make_cyclic_operations():
    """Build operations with short and long cycles (some connected), chains, a hub and isolated nodes across runs."""
    rng = random.Random(3)
    ids = [f"op-{i}" for i in rng.sample(range(1000), 150)]
    adjacency = {node: [] for node in ids}
    for cycle in (ids[:1], ids[1:3], ids[3:8], ids[8:45]):
        for node, target in zip(cycle, cycle[1:] + cycle[:1]):
            adjacency[node].append(target)
    for node, target in [(1, 45), (45, 3), (4, 8), (20, 46), (47, 0)]:
        adjacency[ids[node]].append(ids[target])
    for i in range(51, 140):
        adjacency[ids[i]] += rng.sample([ids[i - 1], ids[i - 2], ids[50], "unknown"], 2)
    return [
        {
            "id": node,
            "dependencies": json.dumps(targets),
            "pipeline_run_id": rng.choice(["a", "b", "c", None]),
            "operation_status": rng.choice(["FAILED", "SUCCESS", "SUCCESS", None]),
        }
        for node, targets in adjacency.items()
    ]


@pytest.fixture
def tangled(spark):
    rows = make_cyclic_operations()
    with settings(spark, {BLOCK_LINKS_SETTING: "30"}):
        yield make_df(spark, "operations", rows), ReferenceGraph(rows)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def exported(spark, request):
    rows = read_export(request.getfixturevalue(request.param), "operations")
    with settings(
        spark,
        (
            LARGE_SCALE_CONF | {BLOCK_LINKS_SETTING: "8"}
            if request.param == "awkward_dir"
            else {}
        ),
    ):
        yield make_df(spark, "operations", rows), ReferenceGraph(rows)


def test_dependency_depth_matches_reference(tangled):
    operations, graph = tangled
    depths = {node: length - 1 for node, length in graph.longest(lambda _: 1).items()}
    expected = [
        (node, len(targets), depths.get(node)) for node, targets in graph.links.items()
    ]
    assert_same_rows(dependencies.dependency_depth(operations).collect(), expected)


def test_detects_cycles_larger_than_a_block(tangled):
    assert_cycles_match_reference(*tangled)


def test_cycles_exclude_connecting_nodes_that_span_many_blocks(spark):
    rows = [
        {
            "id": f"{name}{i}",
            "dependencies": json.dumps([f"{target}{i}" for target in targets]),
        }
        for i in range(20)
        for name, targets in [
            ("first", ["first", "between"]),
            ("between", ["last"]),
            ("last", ["last"]),
        ]
    ]
    with settings(spark, {BLOCK_LINKS_SETTING: "60"}):
        assert_cycles_match_reference(
            make_df(spark, "operations", rows), ReferenceGraph(rows)
        )


def test_group_cycles_uses_bounded_memory_per_edge():
    ids = [f"op-{i:016d}" for i in range(30_000)]
    edges = pa.table({"node": ids, "target": ids[1:] + ids[:1]})
    mapper = in_block.make_block_mapper(in_block.group_cycles)
    result = pa.Table.from_batches(mapper(iter(edges.to_batches(1000)))).to_pydict()
    assert (
        sorted(result["node"]) == ids
        and len(set(result["root"])) == 1
        and result["root"][0] in ids
    )
    assert measure_peak_bytes_per_row(mapper, edges) < 200


def assert_cycles_match_reference(operations, graph):
    sccs = {
        n: [other for other in graph.hops_from(n) if n in graph.hops_from(other)]
        for n in graph.links
    }
    expected = [
        (n, graph.column(n, "pipeline_run_id"), min(scc), len(scc))
        for n, scc in sccs.items()
        if scc
    ]
    assert_same_rows(dependencies.dependency_cycles(operations).collect(), expected)


def test_connected_components_match_reference(tangled):
    operations, graph = tangled
    for node, target in [
        (node, target) for node in graph.links for target in graph.links[node]
    ]:
        graph.links[target].add(node)
    components = {node: {node, *graph.hops_from(node)} for node in graph.links}
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_same_rows(dependencies.lineage_components(operations).collect(), expected)


def test_blast_radius_matches_reference(tangled):
    assert_blast_radius_matches_reference(*tangled)


def test_blast_radius_with_many_failures_sharing_a_hub(spark):
    # Some failures share the hub as their only dependent, some have other dependents too, and some depend on the hub.
    failures = [
        (f"failed-{n}", ["hub"] if n % 50 == 0 else [], "FAILED") for n in range(200)
    ]
    downstream = [
        (f"after-{n}", ["hub", f"failed-{2 * n}", f"after-{n // 2}"], None)
        for n in range(150)
    ]
    rows = [
        {
            "id": node,
            "dependencies": json.dumps(targets),
            "operation_status": status,
            "pipeline_run_id": str(n // 7),
        }
        for n, (node, targets, status) in enumerate(
            [*failures, ("hub", [f[0] for f in failures], None), *downstream]
        )
    ]
    assert_blast_radius_matches_reference(
        make_df(spark, "operations", rows), ReferenceGraph(rows)
    )


def test_failures_upstream_of_same_hub_share_one_search():
    pairs = [
        *(("hub", f"failed-{n}") for n in range(10_000)),
        *((f"after-{n}", "hub") for n in range(190_000)),
    ]
    edges = [
        {"node": a, "target": b, "block": 0, "label": a[-3:], "label_is_local": True}
        for a, b in pairs
    ]
    seeds = [
        {"source": target, "node": target, "hops": 0} for _, target in pairs[:10_000]
    ]
    subgraph = pa.concat_tables(
        map(pa.Table.from_pylist, (edges, seeds)), promote_options="default"
    )
    with mock.patch.object(
        search._Subgraph, "search", autospec=True, side_effect=search._Subgraph.search
    ) as search_spy:
        result = pa.Table.from_batches(
            search.search_downstream(subgraph.to_batches())
        ).to_pylist()
    assert [len(call.args[1]) for call in search_spy.call_args_list] == [1]
    assert Counter(
        (row["nodes"], row["local_labels"], row["hops"]) for row in result
    ) == {(190_001, 1101, 2): 10_000}


def test_search_downstream_does_not_retain_copy_of_input_rows():
    pairs = [
        (f"op-{n:016d}", f"op-{n // divisor:016d}")
        for n in range(1, 20_000)
        for divisor in (2, 3, 5, 7)
    ]
    edges = [
        {
            "node": a,
            "target": b,
            "block": 0,
            "label": a[:-2] * 20,
            "label_is_local": True,
        }
        for a, b in pairs
    ]
    seeds = [{"source": pairs[0][1], "node": pairs[0][1], "hops": 0}]
    subgraph = pa.concat_tables(
        map(pa.Table.from_pylist, (edges, seeds)), promote_options="default"
    )
    (result,) = pa.Table.from_batches(
        search.search_downstream(subgraph.to_batches(1000))
    ).to_pylist()
    assert (result["nodes"], result["local_labels"]) == (19_999, 200)
    assert measure_peak_bytes_per_row(search.search_downstream, subgraph) < 150


def test_deep_graph_spanning_many_blocks_converges_in_few_iterations(spark):
    ids = [f"op-{i:05d}" for i in range(8000)]
    rows = [
        {"id": node, "dependencies": json.dumps(ids[max(n - 2, 0) : n])}
        for n, node in enumerate(ids)
    ]
    patcher = mock.patch.object(paths, "into_blocks", wraps=paths.into_blocks)
    with settings(spark, {BLOCK_LINKS_SETTING: "500"}), patcher as into_blocks_spy:
        depths = (
            dependencies.dependency_depth(make_df(spark, "operations", rows))
            .select("id", "depth")
            .collect()
        )
    assert_same_rows(depths, [(node, depth) for depth, node in enumerate(ids)])
    assert into_blocks_spy.call_count <= 3


def make_path_block(edges):
    """Build an Arrow block from (node, target, offset) tuples."""
    rows = [
        {"node": a, "target": b, "floor": 1.0, "offset": offset, "is_only_row": False}
        for a, b, offset in edges
    ]
    return pa.Table.from_pylist(rows)


def test_shorten_paths_uses_bounded_memory_per_edge():
    block = make_path_block(
        (f"op-{n:016d}", f"op-{n - lag:016d}", 1.0)
        for n in range(2, 15_000)
        for lag in (1, 2)
    )
    assert (
        measure_peak_bytes_per_row(
            in_block.make_block_mapper(in_block.shorten_paths), block
        )
        < 150
    )


@pytest.mark.parametrize("batch_rows", [1, 4, 100])
def test_shorten_paths_keeps_longest_path_to_external_nodes_and_leaves_cycles_unresolved(
    batch_rows,
):
    fan_out_edges = [("wide", f"outside-{n}", 1.0) for n in range(17)]
    unresolved_edges = [
        ("near", "far", 2.0),
        ("next", "near", 1.0),
        ("next", "far", 3.0),
        ("near", "far", 5.0),
    ]
    other_edges = [
        ("leaf", None, 1.0),
        ("done", "leaf", 2.0),
        ("near", "done", 4.0),
        ("loop", "loop", 1.0),
    ]
    block = make_path_block(
        [*unresolved_edges, *fan_out_edges, ("after", "wide", 1.0), *other_edges]
    )
    result = pa.Table.from_batches(
        in_block.make_block_mapper(in_block.shorten_paths)(
            iter(block.to_batches(batch_rows))
        )
    )
    rows = [
        (a, b, floor, b and offset, is_only)
        for a, b, floor, offset, is_only in zip(*result.to_pydict().values())
    ]
    expected = [
        ("leaf", None, 1.0, None, True),
        ("done", None, 3.0, None, True),
        ("near", "far", 7.0, 5.0, True),
        ("next", "far", 8.0, 6.0, True),
        ("loop", "loop", 1.0, 1.0, True),
        ("after", "wide", 1.0, 1.0, True),
        *((node, target, 1.0, 1.0, False) for node, target, _ in fan_out_edges),
    ]
    assert_same_rows(rows, expected)


def test_block_size_grows_with_iterations_not_graph_size(spark):
    for num_edges in (10**8, 10**9):
        assert [
            num_edges // compute_block_count(spark, num_edges, step)
            for step in (0, 3, 4)
        ] == [250_000, 250_000, 1_000_000]


def assert_blast_radius_matches_reference(operations, graph):
    expected = []
    for failed_id in (
        node
        for node in graph.links
        if graph.column(node, "operation_status") == "FAILED"
    ):
        hops = {
            n: graph.hops_from(n)[failed_id]
            for n in graph.links
            if n != failed_id and failed_id in graph.hops_from(n)
        }
        run_ids = {graph.column(node, "pipeline_run_id") for node in hops} - {None}
        expected.append(
            (failed_id, None, len(hops), len(run_ids), max(hops.values(), default=0))
        )
    assert_same_rows(dependencies.failure_blast_radius(operations).collect(), expected)


def test_depth_and_components_of_long_chain_spanning_many_blocks(spark):
    ids = [f"op-{i}" for i in random.Random(5).sample(range(10**6), 3000)]
    rows = [
        {"id": node, "dependencies": json.dumps([target])}
        for node, target in zip(ids, ["unknown", *ids])
    ]
    operations = make_df(spark, "operations", rows)
    with settings(spark, {BLOCK_LINKS_SETTING: "500"}):
        depths = (
            dependencies.dependency_depth(operations).select("id", "depth").collect()
        )
        components = (
            dependencies.lineage_components(operations).drop("id").distinct().collect()
        )
    assert_same_rows(depths, [(node, depth) for depth, node in enumerate(ids)])
    assert_same_rows(components, [(min(ids), len(ids))])


def test_blast_radius_of_long_chain_with_random_ids(spark):
    ids = [f"op-{i}" for i in random.Random(6).sample(range(10**6), 3000)]
    downstream_counts = {
        ids[position]: len(ids) - position - 1 for position in range(0, len(ids), 50)
    }
    rows = [
        {"id": node, "pipeline_run_id": node, "dependencies": json.dumps([target])}
        | ({"operation_status": "FAILED"} if node in downstream_counts else {})
        for node, target in zip(ids, ["unknown", *ids])
    ]
    expected = [
        (node, None, count, count, count) for node, count in downstream_counts.items()
    ]
    assert_same_rows(
        dependencies.failure_blast_radius(make_df(spark, "operations", rows)).collect(),
        expected,
    )


def test_critical_path_matches_reference(exported):
    operations, graph = exported
    run_by_node = {node: graph.column(node, "pipeline_run_id") for node in graph.links}
    graph.links = {
        node: {t for t in targets if run_by_node[t] == run_by_node[node]}
        for node, targets in graph.links.items()
    }

    def get_duration(node):
        seconds = graph.column(node, "operation_duration")
        return (
            seconds
            if seconds is not None and math.isfinite(seconds) and seconds > 0
            else 0.0
        )

    lengths = graph.longest(get_duration)
    nodes_by_run = defaultdict(list)
    for node, run_id in run_by_node.items():
        nodes_by_run[run_id].append(node)
    nodes_by_run.pop(None, None)
    expected = [
        (
            run_id,
            len(nodes),
            sum(map(get_duration, nodes)),
            len(nodes) - len(acyclic_lengths),
            max(acyclic_lengths, default=None),
        )
        for run_id, nodes in nodes_by_run.items()
        for acyclic_lengths in [[lengths[node] for node in nodes if node in lengths]]
    ]
    rows = dependencies.critical_path(operations).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    for row in rows:
        assert lengths.get(row.last_operation_id) == pytest.approx(row.path_seconds)
        assert (
            row.last_operation_id is None
            or run_by_node[row.last_operation_id] == row.pipeline_run_id
        )


def test_settle_paths_passes_through_node_columns_without_copying_block():
    block = make_path_block(
        (f"op-{n:016d}", f"op-{n // 2:016d}" if n else None, 1.0) for n in range(60_000)
    )
    run_ids = pa.array([f"run-{i // 10:0300d}" for i in range(len(block))])
    block, mapper = block.append_column(
        "pipeline_run_id", run_ids
    ), in_block.make_block_mapper(in_block.settle_paths)
    result = pa.Table.from_batches(mapper(iter(block.to_batches(1000)))).sort_by("node")
    assert result["pipeline_run_id"].to_pylist() == run_ids.to_pylist()
    assert result["floor"].to_pylist() == [
        i.bit_length() + 1 for i in range(len(block))
    ]
    assert measure_peak_bytes_per_row(mapper, block) < 250


def test_asset_rank_matches_reference_pagerank(exported):
    operations, graph = exported
    asset_by_node = {
        n: (graph.column(n, "account_id"), graph.column(n, "operation_name"))
        for n in graph.links
    }
    adjacency = {asset: set() for asset in asset_by_node.values() if None not in asset}
    for node, targets in graph.links.items():
        if asset_by_node[node] in adjacency:
            adjacency[asset_by_node[node]] |= (
                {asset_by_node[t] for t in targets} & adjacency.keys()
            ) - {asset_by_node[node]}
    num_assets = len(adjacency)
    scores = {asset: 1 / num_assets for asset in adjacency}
    for _ in range(20):
        dangling_mass, contributions = (
            sum(scores[asset] for asset, targets in adjacency.items() if not targets),
            Counter(),
        )
        for asset, targets in adjacency.items():
            contributions.update(
                {target: scores[asset] / len(targets) for target in targets}
            )
        scores = {
            asset: 0.15 / num_assets
            + 0.85 * (contributions[asset] + dangling_mass / num_assets)
            for asset in adjacency
        }
    in_degrees = Counter(target for targets in adjacency.values() for target in targets)
    expected = [(*asset, in_degrees[asset], score) for asset, score in scores.items()]
    assert_same_rows(dependencies.asset_rank(operations).collect(), expected)
