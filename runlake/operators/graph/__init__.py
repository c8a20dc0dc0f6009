"""Graph algorithms for graphs of any size and depth.

Traversing one hop per shuffle would need as many shuffles as the graph is deep. Instead, nodes are range-partitioned
into blocks of bounded size by ``place``, a locality key that keeps neighbours close. Each task processes its block
as far as it can locally, and only cross-block links are joined and iterated on. No run, account or component has
to fit in a single block, and ``place`` affects only performance, never results.

Two schemas are used throughout, both with string node ids:

- nodes: one row per ``node``, with ``targets`` (an array of distinct ids) and ``place``.
- links: one row per ``node`` and ``target``, with ``place``. A null target only records that the node exists,
  and every node has at least one row.
"""
