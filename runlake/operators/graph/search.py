"""Multi-source breadth-first search over one area of a graph, run within a single task.

Sources with the same start nodes, such as all those feeding one hub, share a search. Distinct starts are packed
into bitsets, one bit each, so a single link traversal advances 64 of them.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from runlake.operators.graph.in_block import Batches, RowIndex, numbered, index_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "exit": pa.string(),
        "block": pa.int32(),
        "label": pa.string(),
        "nodes": pa.int64(),
        "local_labels": pa.int64(),
        "hops": pa.int32(),
    }
)
# Limits on the number of bitset words held by a search and the number of rows processed at once.
_MOST_CELLS = 1 << 21
_MAX_ROWS = 1 << 15


class _SearchStart(NamedTuple):
    """A search's starting points as sorted (hops, node) pairs from 0 hops. The search skips the node ``avoided``."""

    points: tuple[tuple[int, int], ...]
    avoided: int | None = None


class _SearchSource(NamedTuple):
    """A source's name, its node index in the area (-1 if absent), and its distance to its nearest starting point."""

    name: str
    position: int
    lead: int


def search_downstream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search one area. Rows with a ``source`` are its entries; all other rows are its links.

    For each source, yields every ``exit`` reached and a partial aggregate per block and label. Labels that occur
    in only one block are counted in ``local_labels`` instead of being listed.
    """
    subgraph, pending = _read_area_and_starts(batches)
    while pending:
        chunk, pending = (
            pending[: subgraph.starts_at_once],
            pending[subgraph.starts_at_once :],
        )
        results, visited = subgraph.search([start for start, _ in chunk])
        completed = []
        for start_index, (start, sources) in enumerate(chunk):
            for source in sources:
                # A shared search can reach a source on a cycle. It must not count itself, so search it separately.
                reaches_itself = (
                    source.position >= 0
                    and int(visited[source.position, start_index // 64])
                    >> start_index % 64
                    & 1
                )
                if reaches_itself and start.avoided is None:
                    pending.append((start._replace(avoided=source.position), [source]))
                else:
                    completed.append((start_index, source.name, source.lead))
        yield from subgraph.per_source(results, completed, len(chunk))


def _read_area_and_starts(
    batches: Batches,
) -> tuple[_Subgraph, list[tuple[_SearchStart, list[_SearchSource]]]]:
    """Split each incoming batch into links and entries, so rows are held in memory once and only until indexed."""
    links, entries = [], []
    for batch in batches:
        is_link = pc.is_null(batch["source"])
        links.append(
            batch.select(["node", "target", "block", "label", "label_is_local"]).filter(
                is_link
            )
        )
        entries.append(
            batch.select(["source", "node", "hops"]).filter(pc.invert(is_link))
        )
    subgraph = _Subgraph(pa.Table.from_batches(links))
    links.clear()
    return subgraph, subgraph.shared_starts(pa.Table.from_batches(entries))


class _Subgraph:
    """Links indexed by target, with nodes encoded as integers. A link with a null node marks its target as an exit.

    Results are aggregated into numbered buckets (``account``): first the (block, label) groups, then the exits.
    """

    def __init__(self, rows: pa.Table) -> None:
        self._ids, node, target = numbered(rows)
        links = np.flatnonzero(node >= 0)
        exits = np.unique(target[node < 0])
        self._dependents = node[links].astype(np.int64)
        self._by_target = RowIndex(target[links], len(self._ids))
        self.starts_at_once = 64 * max(_MOST_CELLS // (len(self._ids) + len(links)), 1)

        # All links of a node have the same block and label, so use its first row. Nodes come first in the ids.
        node_rows = links[np.unique(self._dependents, return_index=True)[1]]
        labels = pc.unique(rows["label"]).drop_null()
        block = rows["block"].to_numpy()[node_rows].astype(np.int64)
        label = index_of(rows["label"], labels)[node_rows]
        is_local = rows["label_is_local"].take(node_rows).to_numpy()
        shared_label = np.where(is_local, -1, label)
        _, first_indices, bucket_ids = np.unique(
            block << 32 | (shared_label + 1), return_index=True, return_inverse=True
        )
        bucket_labels = labels.take(
            pa.array(shared_label[first_indices], mask=shared_label[first_indices] < 0)
        )
        buckets = [
            pa.table({"block": block[first_indices], "label": bucket_labels}),
            pa.table({"exit": self._ids.take(exits)}),
        ]
        self._accounts = pa.concat_tables(buckets, promote_options="default")
        self._tally_of, self._exit_of, self._local_label_of = np.full(
            (3, len(self._ids)), -1, np.int32
        )
        self._tally_of[: len(node_rows)] = bucket_ids
        self._exit_of[exits] = len(first_indices) + np.arange(len(exits))
        self._local_label_of[: len(node_rows)] = np.where(is_local, label, -1)

    def shared_starts(
        self, entries: pa.Table
    ) -> list[tuple[_SearchStart, list[_SearchSource]]]:
        """Group sources by distinct start. A source's search begins at its dependents, not at the source itself."""
        entries, sources_by_start = entries.sort_by("source"), defaultdict(list)
        positions = (
            index_of(entries[column], self._ids).tolist()
            for column in ("source", "node")
        )
        rows = zip(
            entries["source"].to_pylist(), *positions, entries["hops"].to_pylist()
        )
        for (name, position), source_rows in groupby(rows, itemgetter(0, 1)):
            points = []
            for *_, node, hops in source_rows:
                start_nodes = (
                    self._dependents[self._by_target.rows_of(node)].tolist()
                    if node == position
                    else [node]
                )
                points += [
                    (hops + (node == position), start_node)
                    for start_node in start_nodes
                ]
            min_hops = min(points)[0]
            start = _SearchStart(
                tuple(sorted((hops - min_hops, node) for hops, node in points))
            )
            sources_by_start[start].append(_SearchSource(name, position, min_hops))
        return list(sources_by_start.items())

    def search(self, starts: list[_SearchStart]) -> tuple[pa.Table, np.ndarray]:
        """Return the aggregates per start and bucket, and for each node a bitset of the starts that reach it."""
        visited = np.zeros((len(self._ids), -(-len(starts) // 64)), np.uint64)
        results, frontiers, cell_count = [], [], 0
        for cells, bits, hops in self._levels(starts, visited):
            frontiers.append((cells, bits, np.full(len(cells), hops)))
            if (cell_count := cell_count + len(cells)) > _MOST_CELLS:
                results = [
                    _aggregate_results([*results, *self._booked(frontiers, visited)])
                ]
                frontiers = []
                cell_count = 0
        for start_index, start in enumerate(starts):
            if start.avoided is not None:
                visited[start.avoided, start_index // 64] ^= np.uint64(
                    1 << start_index % 64
                )
        return (
            _aggregate_results(
                [
                    *results,
                    *self._booked(frontiers, visited),
                    *self._local_labels(visited),
                ]
            ),
            visited,
        )

    def per_source(
        self, results: pa.Table, sources: list[tuple[int, str, int]], start_count: int
    ) -> Batches:
        by_start = RowIndex(results["start"].to_numpy(), start_count)
        chunk_size = max(_MAX_ROWS // len(self._accounts), 1)
        for chunk_start in range(0, len(sources), chunk_size):
            start_indices, names, hop_offsets = zip(
                *sources[chunk_start : chunk_start + chunk_size]
            )
            rows, source_indices = by_start.rows_of_all(np.array(start_indices))
            matched = results.take(rows)
            buckets = self._accounts.take(matched["account"])
            columns = dict(
                zip(
                    matched.column_names + buckets.column_names,
                    matched.columns + buckets.columns,
                )
            )
            source_columns = {
                "source": pa.array(names).take(source_indices),
                "hops": matched["hops"].to_numpy()
                + np.array(hop_offsets)[source_indices],
            }
            yield from pa.table(columns | source_columns).select(
                SEARCH_RESULT_SCHEMA.names
            ).cast(SEARCH_RESULT_SCHEMA).to_batches()

    def _levels(
        self, starts: list[_SearchStart], visited: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield each BFS frontier: the cells of ``visited`` with newly set bits, those bits, and the distance."""
        word_count = visited.shape[1]
        visited_flat = visited.reshape(-1)
        seeds_by_hops = defaultdict(list)
        for start_index, start in enumerate(starts):
            word = start_index // 64
            bit = 1 << start_index % 64
            if start.avoided is not None:
                visited[start.avoided, word] |= np.uint64(bit)
            for hops, node in start.points:
                seeds_by_hops[hops].append((node * word_count + word, bit))
        cells = np.zeros(0, np.int64)
        bits = np.zeros(0, np.uint64)
        hops = 0
        while len(cells) or seeds_by_hops:
            hops = hops + 1 if len(cells) else min(seeds_by_hops)
            links, parent_indices = self._by_target.rows_of_all(cells // word_count)
            cells = (
                self._dependents[links] * word_count
                + cells[parent_indices] % word_count
            )
            bits = bits[parent_indices]
            if hops in seeds_by_hops:
                seeds = np.array(seeds_by_hops.pop(hops), np.uint64)
                cells = np.r_[cells, seeds[:, 0].astype(np.int64)]
                bits = np.r_[bits, seeds[:, 1]]
            reached = np.unique(cells)
            previous_bits = visited_flat[reached]
            np.bitwise_or.at(visited_flat, cells, bits)
            bits = visited_flat[reached] ^ previous_bits
            cells, bits = reached[bits != 0], bits[bits != 0]
            yield cells, bits, hops

    def _booked(
        self, frontiers: list[tuple[np.ndarray, ...]], visited: np.ndarray
    ) -> Iterator[pa.Table]:
        if frontiers:
            cells, bits, hops = map(np.concatenate, zip(*frontiers))
            nodes, word_indices = np.divmod(cells, visited.shape[1])
            for bucket_ids in (self._tally_of[nodes], self._exit_of[nodes]):
                yield from _count_per_source(
                    word_indices, bits, bucket_ids, hops, "nodes"
                )

    def _local_labels(self, visited: np.ndarray) -> Iterator[pa.Table]:
        nodes = np.flatnonzero(self._local_label_of >= 0)
        nodes = nodes[np.argsort(self._local_label_of[nodes])]
        first_indices = np.unique(self._local_label_of[nodes], return_index=True)[1]
        label_bits = np.bitwise_or.reduceat(visited[nodes], first_indices)
        labels, word_indices = np.nonzero(label_bits)
        bucket_ids = self._tally_of[nodes[first_indices[labels]]]
        yield from _count_per_source(
            word_indices,
            label_bits[labels, word_indices],
            bucket_ids,
            np.zeros_like(word_indices),
            "local_labels",
        )


def _count_per_source(
    word_indices: np.ndarray,
    bits: np.ndarray,
    bucket_ids: np.ndarray,
    hops: np.ndarray,
    count_column: str,
) -> Iterator[pa.Table]:
    """Count rows per bucket for each start set in ``bits``, pre-aggregating identical bitsets before unpacking."""
    rows = pa.table(
        {"word": word_indices, "bits": bits, "account": bucket_ids, "hops": hops}
    ).filter(bucket_ids >= 0)
    grouped = rows.group_by(["word", "bits", "account"], use_threads=False)
    aggregated = grouped.aggregate([([], "count_all"), ("hops", "max")])
    for chunk_start in range(0, max(len(aggregated), 1), _MAX_ROWS):
        chunk = aggregated.slice(chunk_start, _MAX_ROWS)
        unpacked = np.unpackbits(
            chunk["bits"].to_numpy().view(np.uint8), bitorder="little"
        )
        row_indices, bit_offsets = np.divmod(np.flatnonzero(unpacked.view(bool)), 64)
        chunk = chunk.take(row_indices)
        zeros = np.zeros(len(row_indices), np.int64)
        key_columns = {
            "start": chunk["word"].to_numpy() * 64 + bit_offsets,
            "account": chunk["account"],
        }
        counts = {
            "nodes": zeros,
            "local_labels": zeros,
            count_column: chunk["count_all"],
            "hops": chunk["hops_max"],
        }
        yield _aggregate_results([pa.table(key_columns | counts)])


def _aggregate_results(results: list[pa.Table]) -> pa.Table:
    aggregations = [("nodes", "sum"), ("local_labels", "sum"), ("hops", "max")]
    aggregated = (
        pa.concat_tables(results)
        .group_by(["start", "account"], use_threads=False)
        .aggregate(aggregations)
    )
    return aggregated.rename_columns(
        {f"{column}_{func}": column for column, func in aggregations}
    )
