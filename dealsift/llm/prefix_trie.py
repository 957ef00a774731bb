"""Build a trie of conversation prefixes with subtree totals that show how much a prefix cache would save, and where.

Each node is a distinct prefix of turns. Its key is the sum of 104-bit hashes of each turn and its depth, so a running
sum computes the keys for a conversation of any length. With 10**11 nodes at one depth, the probability of any key
collision is below one in a billion.

Totals are aggregated bottom-up with time-forward processing, over connected *shards* of bounded size:

* A node's *tier* is the base-``fan`` logarithm of its conversation count. Connected nodes in one tier have fewer than
  ``fan`` branches in total, however frequent their prefix is. The shards of a tier are swept in parallel, and their
  root totals are summed per parent and passed to the sweep of a higher tier.
* A *band* spans ``band_levels`` levels. The totals below each band are precomputed, so the bands of a very long
  conversation can be processed independently.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    every,
    expr,
    greatest,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from dealsift.llm.corpus import working_space
from dealsift.llm.spilling_queue import CAPACITY
from dealsift.llm.time_forward import TOTALS, sweep
from dealsift.scaling.ordering import with_running_sum
from dealsift.scaling.skew import skew_join
from dealsift.sources.files import TemporaryFolder, qualify_path
from dealsift.sources.scratch import materialize, new_scratch_path

FAN_OUT = 64
BAND_LEVELS = 4096
IDS_PER_CHUNK = 65_536

NODE_KEYS = ["depth", "node"]


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``(depth, node)``.

    Each node has a ``depth``, a key (``node``), its ``parent`` key, the smallest ``conv_id`` passing through it and
    through its parent (``parent_conv_id``), and the ``size`` of its last text. Its metrics are ``n_convs``
    (conversations with this prefix), ``n_ends`` (those ending here), ``n_children``, ``n_leaves`` (leaves in its
    subtree) and ``saved`` (the sum of ``(n_convs - 1) * size`` over its subtree). A subtree includes its root.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    fan: int = FAN_OUT,
    band_levels: int = BAND_LEVELS,
    queue_capacity: int = CAPACITY,
) -> PrefixTrie:
    """Build a prefix trie from ``(conv_id, turn, role, text)`` rows. The root has depth 0 and no text.

    ``conversations`` may list additional ``conv_id``s that have no turns and end at the root. ``size`` is the cost of
    a turn, such as a token count column, and defaults to the length of its text in UTF-8 bytes.

    Turns are ordered by ``turn`` (nulls first), then role, then text. A null role or text is treated as empty.
    Duplicate rows count as separate turns, and texts are compared without truncation. Rows with a null ``conv_id`` and
    other columns are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    if fan < 2 or band_levels < 1:
        raise ValueError("The fan must be at least 2, and a band at least one level.")
    with working_space(turns.sparkSession) as save:
        paths = _build_path_rows(
            turns, conversations, octet_length("text") if size is None else size
        )
        paths = materialize(paths.withColumn("band", expr(f"depth div {band_levels}")))
        nodes = materialize(_distinct_nodes(paths, fan))
        sharded = materialize(_assign_shards(nodes, paths), partition_by=["tier"])
        opens_band = col("depth") % band_levels == 0
        totals = _sweep_tiers(
            sharded,
            _totals_below_bands(nodes, paths, opens_band),
            opens_band,
            queue_capacity,
        )
        columns = [
            *NODE_KEYS,
            "parent",
            "conv_id",
            "parent_conv_id",
            "size",
            "n_convs",
            "n_ends",
            *TOTALS,
        ]
        return PrefixTrie(
            save(totals.select(*columns)),
            save(paths.filter("is_end").select("conv_id", *NODE_KEYS)),
        )


def trie_report(trie: PrefixTrie, ids_per_chunk: int = IDS_PER_CHUNK) -> DataFrame:
    """Return each node's counts and a digest of the conversations ending there, keyed by smallest id and depth.

    ``ends_sha256`` hashes their integer ids, sorted ascending and comma-separated. The ids are streamed into the hash
    in bounded chunks, so the full list of a conversation's duplicates is never held in memory.
    """
    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    chunks = trie.ends.groupBy(
        *NODE_KEYS, expr(f"conv_id div {ids_per_chunk}").alias("chunk")
    ).agg(ids)
    sorted_chunks = (
        chunks.repartition(*NODE_KEYS)
        .sortWithinPartitions(*NODE_KEYS, "chunk")
        .select(*NODE_KEYS, "ids")
    )
    digests = sorted_chunks.mapInArrow(
        _digest_chunks, "depth long, node string, ends_sha256 string"
    )
    numeric_columns = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
    ]
    return trie.nodes.join(digests, NODE_KEYS, "left").select(
        *[col(name).cast("long") for name in numeric_columns],
        col("saved").alias("saved_tokens"),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def branch_points(trie: PrefixTrie) -> DataFrame:
    """Find where each conversation diverges from all those with smaller ids, so shared turns can be stored once.

    ``shared_turns`` is the length of the longest prefix shared with any of them, and ``shared_with`` is the smallest
    id with that prefix, or null if no turn is shared. ``is_contained`` is true if no turn follows the prefix, as in an
    exact or truncated duplicate. The smallest ``conv_id`` shares nothing and is not contained, even if it has no turns.
    """
    conv_id, depth = col("conv_id"), col("depth")
    branch_nodes = trie.nodes.filter(~conv_id.eqNullSafe(col("parent_conv_id")))
    branching = branch_nodes.select(
        "conv_id", greatest(depth - 1, lit(0)), "parent_conv_id", lit(False)
    )
    shared_ends = trie.nodes.filter((col("n_ends") > 0) & (col("n_convs") > 1))
    ends = skew_join(
        trie.ends,
        shared_ends.select(*NODE_KEYS, conv_id.alias("first")),
        NODE_KEYS,
        row_key=["conv_id"],
    )
    contained = ends.filter(conv_id != col("first")).select(
        "conv_id", "depth", "first", lit(True)
    )
    points = branching.union(contained).toDF(
        "conv_id", "shared_turns", "shared_with", "is_contained"
    )
    return points.withColumn(
        "shared_with", when(col("shared_turns") > 0, col("shared_with"))
    )


def _build_path_rows(
    turns: DataFrame, conversations: DataFrame | None, size: Column
) -> DataFrame:
    """Return one ``(conv_id, depth, node, parent, size, is_end)`` row per node on each conversation's path."""
    text_cols = [coalesce(col(name), lit("")).alias(name) for name in ("role", "text")]
    rows = turns.filter(isnotnull("conv_id"))
    rows = rows.select(
        "conv_id",
        struct("turn").alias("slot"),
        *text_cols,
        coalesce(size, lit(0)).alias("size"),
    )
    # Keep the full text after the scan only where it may be needed as a tiebreaker.
    ties = materialize(rows.groupBy("conv_id", "slot").count().filter(col("count") > 1))
    hashed = skew_join(
        rows, ties, ["conv_id", "slot"], "left", row_key=["text"]
    ).select(
        "conv_id",
        "slot",
        when(isnotnull("count"), struct("role", "text")).alias("tie"),
        unhex(sha2(concat_ws(":", octet_length("role"), "role", "text"), 256))
        .substr(1, 16)
        .alias("digest"),
        col("size").cast("long"),
    )
    hashed = materialize(hashed.withColumn("arrival", monotonically_increasing_id()))
    ranked = with_running_sum(
        hashed, ["conv_id"], ["slot", "tie", "arrival"], lit(1), "before", "length"
    )
    ranked = ranked.withColumn("depth", col("before") + 1)

    high, low = (xxhash64(lit(seed), "depth", "digest") for seed in range(2))
    turn_hash = (
        high.cast("decimal(19,0)") * 2**40 + shiftrightunsigned(low, 24)
    ).cast("decimal(38,0)")
    is_end = (col("depth") == col("length")).alias("is_end")
    turn_hashes = materialize(
        ranked.select("conv_id", "depth", turn_hash.alias("stride"), "size", is_end)
    )
    summed = with_running_sum(
        turn_hashes, ["conv_id"], ["depth"], col("stride"), "parent"
    )
    keys = (col("parent") + col("stride")).cast("string").alias("node"), col(
        "parent"
    ).cast("string")

    starts = turn_hashes.filter(col("depth") == 1).select(
        "conv_id", lit(False).alias("is_end")
    )
    if conversations is not None:
        starts = starts.unionByName(
            conversations.select("conv_id", lit(True).alias("is_end")).dropna()
        )
    root_rows = starts.groupBy("conv_id").agg(every("is_end").alias("is_end"))
    root_rows = root_rows.withColumns(
        {"depth": lit(0), "node": lit("0"), "size": lit(0)}
    )
    return summed.select("conv_id", "depth", *keys, "size", "is_end").unionByName(
        root_rows, allowMissingColumns=True
    )


def _distinct_nodes(paths: DataFrame, fan: int) -> DataFrame:
    """Return one row per node with its conversation counts, its ``tier`` and its own contribution to ``TOTALS``."""
    nodes = paths.groupBy(*NODE_KEYS, "parent", "band").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("size").alias("size"),
        count("*").alias("n_convs"),
        count_if("is_end").alias("n_ends"),
    )
    n_convs = col("n_convs")
    tier_thresholds = lit([fan**tier for tier in range(1, 63) if fan**tier < 2**63])
    return nodes.withColumns(
        {
            "tier": F.size(
                F.filter(tier_thresholds, lambda threshold: threshold <= n_convs)
            ),
            "n_children": lit(0).cast("long"),
            "n_leaves": (n_convs == col("n_ends")).cast("long"),
            "saved": (n_convs - 1) * col("size"),
        }
    )


def _assign_shards(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` and ``shard``, which identifies the first node on the path with the same tier and band."""
    frequent_nodes = nodes.filter(col("tier") > 0).select(*NODE_KEYS, "tier")
    tiered = skew_join(
        paths, materialize(frequent_nodes), NODE_KEYS, "left", row_key=["conv_id"]
    ).fillna({"tier": 0})
    group_keys = ["conv_id", "band", "tier"]
    shards = tiered.groupBy(*group_keys).agg(
        F.min("depth").alias("top"),
        min_by(xxhash64(*NODE_KEYS), "depth").alias("shard"),
    )
    sharded = nodes.join(shards, group_keys).withColumn(
        "is_shard_root", col("depth") == col("top")
    )

    # A parent with a single conversation has the same conv_id as its child, so it needs no lookup.
    parents = nodes.filter(col("n_convs") > 1).select(
        (col("depth") + 1).alias("depth"),
        col("node").alias("parent"),
        col("conv_id").alias("parent_conv_id"),
    )
    joined = skew_join(
        materialize(sharded), parents, ["depth", "parent"], "left", row_key=["node"]
    )
    parent_id = when(col("depth") > 0, coalesce("parent_conv_id", "conv_id"))
    return joined.withColumn("parent_conv_id", parent_id).drop("band", "top")


def _totals_below_bands(
    nodes: DataFrame, paths: DataFrame, opens_band: Column
) -> DataFrame:
    """Precompute the totals below each band's last nodes, attributing each deeper node to its smallest ``conv_id``."""
    in_lower_band = col("band") > 0
    totals = nodes.filter(in_lower_band).withColumn(
        "n_children", opens_band.cast("long")
    )
    totals = totals.groupBy("conv_id", "band").agg(*_sum_totals())
    boundaries = (
        paths.filter(in_lower_band & opens_band)
        .join(totals, ["conv_id", "band"], "left")
        .fillna(0, TOTALS)
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(desc("band"))
    return _propagate_to_parents(
        boundaries.withColumns(
            {name: F.sum(name).over(suffix_window) for name in TOTALS[1:]}
        )
    )


def _sweep_tiers(
    sharded: DataFrame, messages: DataFrame, opens_band: Column, queue_capacity: int
) -> DataFrame:
    """Sweep the tiers in ascending order. ``messages`` holds the totals that nodes receive from other shards."""
    spark = sharded.sparkSession
    tiers = sorted(row.tier for row in sharded.select("tier").distinct().collect())
    spill_dir = TemporaryFolder(spark, new_scratch_path(spark, "queues"))
    sweep_task = partial(
        sweep, folder=qualify_path(spark, spill_dir.path), capacity=queue_capacity
    )
    messages, tier_results = materialize(messages), []
    try:
        for tier in tiers:
            incoming_totals = messages.groupBy(*NODE_KEYS).agg(
                struct(*_sum_totals()).alias("inbox")
            )
            tier_nodes = sharded.filter(col("tier") == tier).join(
                incoming_totals, NODE_KEYS, "left"
            )
            sums = {
                name: col(name) + coalesce(col("inbox")[name], lit(0))
                for name in TOTALS
            }
            tier_nodes = tier_nodes.withColumns(sums).drop("inbox")
            sorted_nodes = tier_nodes.repartition("shard").sortWithinPartitions(
                desc("depth"), "node"
            )
            tier_results.append(
                materialize(
                    sorted_nodes.mapInArrow(sweep_task, tier_nodes.schema.toNullable())
                )
            )
            roots = tier_results[-1].filter(col("is_shard_root") & ~opens_band)
            messages = messages.unionByName(
                _propagate_to_parents(roots.withColumn("n_children", lit(1)))
            )
    finally:
        spill_dir.remove()
    return reduce(DataFrame.unionByName, tier_results) if tier_results else sharded


def _sum_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in TOTALS]


def _propagate_to_parents(nodes: DataFrame) -> DataFrame:
    return nodes.select(
        (col("depth") - 1).alias("depth"), col("parent").alias("node"), *TOTALS
    )


def _digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (depth, node), node_chunks in groupby(chunks, key=lambda chunk: chunk[:2]):
            digest = hashlib.sha256()
            for index, (_, _, ids) in enumerate(node_chunks):
                digest.update(f"{',' if index else ''}{ids}".encode())
            yield {"depth": depth, "node": node, "ends_sha256": digest.hexdigest()}

    rows = iter_digests()
    while batch_rows := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch_rows)
