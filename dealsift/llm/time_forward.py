"""Time-forward processing (Chiang et al., "External-memory graph algorithms", 1995) of one task's trie nodes.

Nodes arrive deepest level first, so each node follows all of its children. Its totals are propagated to its parent
through a priority queue with the same sort order as the nodes, so no random access is needed.
"""

from collections.abc import Iterator

import pyarrow as pa

from dealsift.llm.spilling_queue import SpillingQueue

TOTALS = ("n_children", "n_leaves", "saved")


def sweep(
    batches: Iterator[pa.RecordBatch], folder: str, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``TOTALS`` bottom-up from children to parents. Propagation stops at nodes with ``is_shard_root``.

    The nodes must be sorted by descending ``depth`` and then by ``node``.
    """
    queue = SpillingQueue(folder, capacity)
    for batch in batches:
        columns = batch.select(
            ["depth", "node", "parent", "is_shard_root", *TOTALS]
        ).to_pydict()
        totals = []
        for depth, node, parent, is_shard_root, n_children, n_leaves, saved in zip(
            *columns.values()
        ):
            while (message := queue.peek()) and message[:2] == (-depth, node):
                _, _, child_leaves, child_saved = queue.pop()
                n_children = n_children + 1
                n_leaves = n_leaves + child_leaves
                saved = saved + child_saved
            if not is_shard_root:
                queue.push((1 - depth, parent, n_leaves, saved))
            totals.append((n_children, n_leaves, saved))
        for name, values in zip(TOTALS, zip(*totals)):
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(values, pa.int64())
            )
        yield batch
    if queue.peek():
        raise RuntimeError(
            "A node's parent is missing from its shard, or the nodes are out of order."
        )
