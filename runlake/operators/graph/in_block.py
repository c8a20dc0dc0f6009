"""Graph algorithms that run within a single task, on one block of links held as an Arrow table."""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_BATCH = 5_000
# A node keeps its original links if path compression would give it more targets than this.
_MAX_SHORTCUTS = 16


class RowIndex:
    """Index of row positions by integer key in ``[0, key_count)``. Rows with a negative key are ignored."""

    def __init__(self, keys: np.ndarray, key_count: int) -> None:
        self._rows = np.argsort(keys)
        self._starts = np.searchsorted(keys[self._rows], np.arange(key_count + 1))

    def rows_of(self, key: int) -> np.ndarray:
        return self._rows[self._starts[key] : self._starts[key + 1]]

    def rows_of_all(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated rows for ``keys``, and for each row the index of its key in ``keys``."""
        positions, key_indices = _expand_ranges(
            self._starts[keys], self._starts[keys + 1]
        )
        return self._rows[positions], key_indices


def make_block_mapper(
    block_func: Callable[[pa.Table], Iterator[pa.Table]],
) -> Callable[[Batches], Batches]:
    """Wrap ``block_func``, which yields result tables, for ``mapInArrow``, treating each partition as one block."""

    def map_partition(batches: Batches) -> Batches:
        if block := [batch for batch in batches if batch.num_rows]:
            for table in block_func(pa.Table.from_batches(block)):
                yield from table.to_batches(_ROWS_PER_BATCH)

    return map_partition


def settle_paths(links: pa.Table) -> Iterator[pa.Table]:
    """Compute each node's longest path length as far as the block allows, leaves first.

    Yields one row with a null target per settled node, plus the links whose target is still unresolved.
    """
    return _LongestPathState(links).rows()


def shorten_paths(links: pa.Table) -> Iterator[pa.Table]:
    """Like ``settle_paths``, but also link each pending node directly to its dependencies outside the block."""
    state = _LongestPathState(links)
    state.shorten()
    return state.rows()


class _LongestPathState:
    """Each node's length lower bound (floor) and pending targets, in flat numeric arrays using a few bytes per link.

    A node's links are a slice of ``_targets`` and ``_offsets``, deduplicated by target and keeping the maximum offset.
    A settled node has the single target -1.
    """

    def __init__(self, links: pa.Table) -> None:
        self._links = links
        self._ids, node, target = numbered(links)
        self._first_rows = np.unique(node, return_index=True)[1]
        self._floors = np.full(len(self._first_rows), -np.inf)
        offset = links["offset"].to_numpy()
        np.maximum.at(self._floors, node, links["floor"].to_numpy())

        rows = self._settle(node, target, offset)
        rows = rows[np.lexsort((-offset[rows], target[rows], node[rows]))]
        rows = rows[
            np.r_[True, (np.diff(node[rows]) != 0) | (np.diff(target[rows]) != 0)]
        ]
        self._targets = array("i", target[rows].tobytes())
        self._offsets = array("d", offset[rows].tobytes())
        self._ends = np.bincount(node[rows]).cumsum()
        self._starts = np.r_[0, self._ends[:-1]]

    def shorten(self) -> None:
        """Compress paths inside the block, processing each node after all of its in-block dependencies."""
        node_count = len(self._floors)
        targets = np.array(self._targets)
        link_nodes = np.repeat(np.arange(node_count), self._ends - self._starts)
        get_dependents = _build_adjacency_lookup(targets, link_nodes, node_count)
        is_shortened = bytearray(len(self._ids))
        # A settled node's -1 target is counted but never decremented, so only pending nodes become ready.
        dependency_counts = np.bincount(
            link_nodes[targets < node_count], minlength=node_count
        )
        ready = array("i", np.flatnonzero(dependency_counts == 0))
        while ready:
            node = ready.pop()
            is_shortened[node] = self._shorten_node(node, is_shortened)
            for dependent in get_dependents(node):
                dependency_counts[dependent] -= 1
                if not dependency_counts[dependent]:
                    ready.append(dependent)

    def rows(self) -> Iterator[pa.Table]:
        """Yield the links with their nodes' columns in batches, since shortcuts can outnumber the input rows."""
        targets = np.asarray(self._targets)
        offsets = np.asarray(self._offsets)
        batch_start = 0
        for batch in self._links.to_batches(_ROWS_PER_BATCH):
            nodes = np.arange(
                *np.searchsorted(
                    self._first_rows, [batch_start, batch_start + len(batch)]
                )
            )
            links, node_indices = _expand_ranges(self._starts[nodes], self._ends[nodes])
            link_nodes = nodes[node_indices]
            updated_columns = {
                "target": self._ids.take(
                    pa.array(targets[links], mask=targets[links] < 0)
                ),
                "offset": offsets[links],
                "floor": self._floors[link_nodes],
                "is_only_row": self._ends[link_nodes] - self._starts[link_nodes] == 1,
            }
            node_rows = batch.take(self._first_rows[link_nodes] - batch_start)
            yield pa.table(
                dict(zip(node_rows.column_names, node_rows.columns)) | updated_columns,
                batch.schema,
            )
            batch_start += len(batch)

    def _settle(
        self, node: np.ndarray, target: np.ndarray, offset: np.ndarray
    ) -> np.ndarray:
        """Update floors and set resolved links' targets to -1. Return indices of pending and settled-node rows."""
        floors = self._floors
        by_target = RowIndex(target, len(self._floors))
        pending_counts = np.bincount(node[target >= 0], minlength=len(floors))
        settled = np.flatnonzero(pending_counts == 0)
        while len(settled):
            # Resolve all links to the newly settled nodes. Nodes with no pending links left are settled next.
            resolved_rows = by_target.rows_of_all(settled)[0]
            dependents = node[resolved_rows]
            np.maximum.at(
                floors,
                dependents,
                offset[resolved_rows] + floors[target[resolved_rows]],
            )
            np.subtract.at(pending_counts, dependents, 1)
            target[resolved_rows], settled = -1, np.unique(
                dependents[pending_counts[dependents] == 0]
            )
        return np.flatnonzero((target >= 0) | (pending_counts[node] == 0))

    def _shorten_node(self, node: int, is_shortened: bytearray) -> bool:
        shortcuts, floor = {}, self._floors[node]
        for target, offset in self._awaited(node):
            next_links = [(target, 0.0)]
            if is_shortened[target]:
                next_links = self._awaited(target)
                floor = max(floor, offset + self._floors[target])
            for next_target, next_offset in next_links:
                shortcuts[next_target] = max(
                    shortcuts.get(next_target, -np.inf), offset + next_offset
                )
            if len(shortcuts) > _MAX_SHORTCUTS:
                return False
        self._floors[node], self._starts[node] = floor, len(self._targets)
        self._targets.extend(shortcuts)
        self._offsets.extend(shortcuts.values())
        self._ends[node] = len(self._targets)
        return True

    def _awaited(self, node: int) -> Iterator[tuple[int, float]]:
        link_slice = slice(self._starts[node], self._ends[node])
        return zip(self._targets[link_slice], self._offsets[link_slice])


def merge_connected(links: pa.Table) -> Iterator[pa.Table]:
    """Assign each id a root: the id with the minimum priority value in its connected component within the block."""
    priorities = np.concatenate(
        [links["node_priority"].to_numpy(), links["target_priority"].to_numpy()]
    )
    ids = pc.unique(link_endpoints(links).take(np.argsort(priorities)))
    left = index_of(links["node"], ids)
    right = index_of(links["target"], ids)
    root = np.arange(len(ids))
    while len(left):
        # Union-find: attach each root to its smallest neighbour, compress paths, and keep links between different trees.
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    yield pa.table({"node": ids, "root": ids.take(root)})


def group_cycles(links: pa.Table) -> Iterator[pa.Table]:
    """Yield the nodes with no path out of the block, whose strongly connected components are therefore fully local.

    Nodes on a cycle get their component's ``root``, found with Kosaraju's algorithm. Targets must not be null.
    """
    ids, node, target = numbered(links)
    local_count = node.max() + 1
    get_successors = _build_adjacency_lookup(node, target, len(ids))
    get_predecessors = _build_adjacency_lookup(target, node, len(ids))
    # Iterative DFS: a node's bitwise complement on the stack marks its post-order visit.
    postorder = array("i")
    visited = bytearray(len(ids))
    stack = array("i", range(local_count))
    while stack:
        if (current := stack.pop()) < 0:
            postorder.append(~current)
        elif not visited[current]:
            visited[current] = True
            stack.extend([~current, *get_successors(current)])
    root = _first_reaching_start(reversed(postorder), get_predecessors, len(ids))
    contained = np.flatnonzero(
        _first_reaching_start(range(local_count, len(ids)), get_predecessors, len(ids))
        < 0
    )
    on_cycle = np.isin(contained, node[root[node] == root[target]])
    yield pa.table(
        {
            "node": ids.take(contained),
            "root": ids.take(pa.array(root[contained], mask=~on_cycle)),
        }
    )


def link_endpoints(links: pa.Table) -> pa.ChunkedArray:
    return pa.chunked_array([*links["node"].chunks, *links["target"].chunks])


def numbered(links: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct ids (nodes first, in order of appearance) and each link's endpoint indices, -1 for null."""
    chunks = pc.dictionary_encode(link_endpoints(links)).chunks
    indices = np.concatenate(
        [chunk.indices.fill_null(-1).to_numpy() for chunk in chunks]
    )
    return chunks[-1].dictionary, indices[: len(links)], indices[len(links) :]


def index_of(values: pa.ChunkedArray, ids: pa.Array) -> np.ndarray:
    """Return each value's index in ``ids``, or -1 if it is missing."""
    return pc.index_in(values, ids).fill_null(-1).to_numpy()


def _first_reaching_start(
    starts: Iterable[int], get_neighbours: Callable[[int], list[int]], node_count: int
) -> np.ndarray:
    """Return, for each node, the first of ``starts`` that equals or reaches it, or -1 if there is none."""
    first_start = array("i", [-1]) * node_count
    for start in starts:
        stack = array("i", [start])
        while stack:
            if first_start[node := stack.pop()] < 0:
                first_start[node] = start
                stack.extend(get_neighbours(node))
    return np.asarray(first_start)


def _build_adjacency_lookup(
    keys: np.ndarray, values: np.ndarray, key_count: int
) -> Callable[[int], list[int]]:
    """Return a function that looks up all values for a key."""
    index = RowIndex(keys, key_count)
    return lambda key: values[index.rows_of(key)].tolist()


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ``[start, end)`` ranges, and for each element the index of its range."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (ends - sizes.cumsum())[range_indices] + np.arange(
        len(range_indices)
    ), range_indices
