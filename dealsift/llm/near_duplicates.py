"""Near-duplicate document detection: Order MinHash generates candidates, and edit distance verifies them.

Two texts are linked only if their word-level edit similarity, ``1 - edits / longer length``, is at least the threshold.
Candidates are texts that share an LSH band, and most candidate pairs are never aligned:

1. Exact duplicates are collapsed into one node.
2. Every bucket member is aligned with the bucket's leader. This takes linear time and connects most duplicate groups.
3. In buckets that still span several components, members that provably match nothing in another component are pruned:
   they have more unshared k-mers than the allowed edits could account for. This eliminates buckets caused by a common
   boilerplate line.
4. Overlapping buckets are merged. Members outside a merged bucket's largest component are compared with all its
   members, once per pair. A text's shuffle replication per merged bucket is bounded by core count, not bucket size.

Any two texts that share a band and meet the threshold therefore end up in one group, wherever the edits occur. Step 4
is quadratic in the number of texts that consist mostly of the same passage but are not linked.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    first,
    greatest,
    isnull,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    some,
    struct,
    to_json,
)

from dealsift.llm.alignment import max_allowed_edits, banded_distance, edit_distances
from dealsift.llm.arrays import offsets_to_run_ids, run_sums
from dealsift.llm.corpus import TILE_KEYS, document_key, working_space
from dealsift.llm.hash_filter import build_bloom_filter, might_contain
from dealsift.llm.order_minhash import (
    SKETCH_PIECE_BYTES,
    Kmers,
    SketchSettings,
    encode_words,
    sketch,
    explode_buckets,
)
from dealsift.llm.tiling import assign_tiles, iter_batch_pairs
from dealsift.llm.words import chunk_batches, apply_text_udf
from dealsift.scaling import bloom
from dealsift.scaling.graphs import connected_components
from dealsift.scaling.skew import skew_join
from dealsift.sources.scratch import materialize, temporary_results

# Use batched alignment for texts with at most MAX_BATCHED_WORDS words and at least MIN_BATCH candidates.
MAX_BATCHED_WORDS, MIN_BATCH = 4096, 4
WORDS_PER_BATCH = 32_768
BYTES_PER_WORD = 4


@dataclass(frozen=True)
class DuplicateSettings(SketchSettings):
    """Deduplication settings. ``tile_kmers`` caps each side of a task's comparison batch and never affects results."""

    min_similarity: float = 0.8
    tile_kmers: int = 200_000


def group_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``group_id`` (the group's smallest id), ``group_size`` and ``kept`` for each input row.

    Exactly one row per group is kept: the one with the smallest id (nulls last), even if rows are repeated. Texts
    with the same words, ignoring ASCII case and punctuation, always share a group, as do all texts without words,
    including null and empty ones. A text shorter than one k-mer links only to such exact matches, and long texts are
    aligned without truncation. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_groups(docs, settings).select(
        "key.doc_id", "group_id", "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Return each group's kept row with all its columns. Ties on id and text go to the row whose JSON sorts first."""
    keep_flags = _assign_groups(docs, settings).groupBy("key")
    keep_flags = keep_flags.agg(
        some("kept").alias("one_stays"), every("kept").alias("all")
    )
    duplicate_keys = materialize(keep_flags.filter(~col("all")).drop("all"))
    # Shuffle only the rows that pass a Bloom filter of the duplicate keys.
    candidates, passthrough = bloom.split(
        docs.select(document_key().alias("key"), struct("*").alias("row")),
        duplicate_keys,
        "key",
    )
    deduplicated = candidates.withColumn(
        "rest", to_json(col("row").dropFields("text"))
    ).groupBy("key")
    deduplicated = deduplicated.agg(min_by("row", "rest").alias("row"))
    deduplicated = deduplicated.join(
        duplicate_keys.filter(~col("one_stays")), "key", "left_anti"
    )
    return passthrough.select("row.*").union(deduplicated.select("row.*"))


def _assign_groups(docs: DataFrame, settings: DuplicateSettings) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("key"), "text")
    with working_space(docs.sparkSession) as keep:
        rows, texts, members = _sketch_and_bucket(keyed_docs, settings)
        assignments = texts.join(
            _connected_components(keyed_docs, texts, members, settings), "node", "left"
        )
        assignments = materialize(
            assignments.withColumn("component", coalesce("component", "node"))
        )
        groups = assignments.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("group_size")
        )
        text_groups = skew_join(
            assignments.select("digest", "component"),
            groups,
            ["component"],
            row_key=["digest"],
        )
        grouped_rows = skew_join(rows, text_groups, ["digest"], row_key=["row"])
        is_kept = (col("row") == col("keeper.row")).alias("kept")
        return keep(
            grouped_rows.select(
                "key", col("keeper.doc_id").alias("group_id"), "group_size", is_kept
            )
        )


def _sketch_and_bucket(
    keyed_docs: DataFrame, settings: DuplicateSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the numbered rows, distinct texts and shared-bucket members. Sketches are released immediately."""
    with temporary_results() as keep:
        sketches = keyed_docs.select("key", sketch("text", settings).alias("sketch"))
        rows = materialize(
            sketches.select(
                "key",
                "key.digest",
                "sketch",
                monotonically_increasing_id().alias("row"),
            )
        )
        precedence = struct(
            isnull("key.doc_id").alias("last"), "key.doc_id", "digest", "row"
        )
        texts = rows.groupBy("digest").agg(
            F.min(precedence).alias("first"),
            count("*").alias("copies"),
            first("sketch").alias("sketch"),
        )
        texts = materialize(texts.withColumn("node", col("first.row")))
        return (
            keep(rows.drop("sketch")),
            keep(texts.drop("sketch")),
            keep(_shared_buckets(texts)),
        )


def _connected_components(
    keyed_docs: DataFrame,
    texts: DataFrame,
    members: DataFrame,
    settings: DuplicateSettings,
) -> DataFrame:
    """Return ``(node, component)`` for each distinct text that is linked to another."""
    words = materialize(
        _encode_texts(
            keyed_docs,
            texts.join(members.select("node").distinct(), "node", "left_semi"),
        )
    )

    edges = _link_by_alignment(
        _leader_candidate_groups(members, settings), words, settings
    )
    components = connected_components(edges)

    followers = members.filter((col("node") != col("leader")) & (col("size") > 2)).join(
        components, "node", "left"
    )
    unresolved = _unresolved_bucket_members(
        followers.withColumn("component", coalesce("component", "node"))
    )
    candidates = materialize(
        unresolved.join(
            _filter_candidates(unresolved, words, settings), "node", "left_semi"
        )
    )
    if (
        candidates.isEmpty()
        or (
            unresolved := _unresolved_bucket_members(_merge_buckets(candidates))
        ).isEmpty()
    ):
        return components
    is_outside_largest = col("component") != col("largest")
    extra_edges = _link_by_alignment(
        unresolved.withColumn("is_left", is_outside_largest).drop("largest"),
        words,
        settings,
    )
    return connected_components(edges.unionByName(extra_edges))


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Return ``(group, node, weight, leader, size)`` for each member of a bucket with more than one member."""
    entries = explode_buckets(
        texts.select("node", col("sketch.kmers").alias("weight"), "sketch"), "group"
    )
    buckets = entries.groupBy("group").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    shared = materialize(buckets.filter(col("size") > 1))
    return skew_join(
        materialize(bloom.apply_bloom_filter(entries, shared, "group")),
        shared,
        ["group"],
        row_key=["node"],
    )


def _encode_texts(keyed_docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(node, words)``, encoding and shuffling only documents that pass a Bloom filter of the requested keys.

    Including the id in the join key, as well as the digest, spreads copies of a text across tasks to avoid skew.
    """
    node_keys = materialize(
        texts.select(struct("first.doc_id", "digest").alias("key"), "node")
    )
    encoded = bloom.apply_bloom_filter(keyed_docs, node_keys, "key").select(
        "key", apply_text_udf(encode_words, "binary", "text").alias("words")
    )
    return (
        encoded.dropDuplicates(["key"]).join(node_keys.hint("merge"), "key").drop("key")
    )


def _leader_candidate_groups(
    members: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Group each leader, as the left entry, with the followers that are close enough in length to match it."""
    is_leader = col("node") == col("leader")
    pairs = materialize(members.select("leader", "node", "weight").distinct())
    leaders = pairs.filter(is_leader).select("leader", col("weight").alias("other"))
    shorter, longer = (
        func("weight", "other") + settings.kmer_words - 1 for func in (least, greatest)
    )
    weighted_pairs = skew_join(pairs, leaders, ["leader"], row_key=["node"])
    candidates = weighted_pairs.filter(
        shorter >= settings.min_similarity * longer - 1e-6
    )
    alignment_cols = col("node").alias("component"), is_leader.alias("is_left")
    return candidates.select(
        col("leader").alias("group"), "node", "weight", *alignment_cols
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with each bucket's ``largest`` component."""
    members = materialize(members.select("group", "node", "weight", "component"))
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("group").agg(
        max_by("component", struct("weight", "component")).alias("largest"),
        count("*").alias("parts"),
    )
    return materialize(
        skew_join(
            members,
            buckets.filter(col("parts") > 1).drop("parts"),
            ["group"],
            row_key=["node"],
        )
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Re-key each bucket by its member with the most buckets, to avoid comparing the same texts for every band."""
    with_counts = members.withColumn(
        "buckets", count("*").over(Window.partitionBy("node"))
    )
    hub = max_by("node", struct("buckets", "node")).alias("hub")
    hubs = materialize(with_counts.groupBy("group").agg(hub))
    with_hubs = skew_join(members, hubs, ["group"], row_key=["node"])
    return with_hubs.select(
        col("hub").alias("group"), "node", "weight", "component"
    ).distinct()


def _filter_candidates(
    members: DataFrame, words: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return a superset of the members that match a member of another component.

    An edit changes at most k of a text's k-mers, so a text with more than k unshared k-mers per allowed edit has no
    match. This holds for any k, but only prunes texts if k is less than the number of words per edit. Shared k-mers are
    looked up in a Bloom filter, whose rare false positives only retain extra candidates.
    """
    similarity = settings.min_similarity
    k = max(
        (
            k
            for k in range(1, settings.kmer_words + 1)
            if k * (1 - similarity) < similarity - 1e-6
        ),
        default=1,
    )

    def explode_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "words", SKETCH_PIECE_BYTES):
            kmers = Kmers.of(chunk["words"], k)
            component = chunk["component"].take(offsets_to_run_ids(kmers.offsets))
            yield pa.record_batch(
                {"kmer": kmers.labelled().view(np.int64), "component": component}
            )

    def filter_by_overlap(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "words", SKETCH_PIECE_BYTES):
            kmers = Kmers.of(chunk["words"], k)
            unshared = run_sums(
                ~might_contain(shared_filter.value, kmers.labelled()),
                kmers.offsets,
                np.int64,
            )
            length = np.diff(kmers.offsets) + k - 1
            min_edits = -(-unshared // k)
            # Assume the best case: all edits are insertions, which maximizes the other text's length.
            yield chunk.select(["node"]).filter(
                min_edits <= max_allowed_edits(length + min_edits, similarity)
            )

    texts = materialize(
        words.join(members.select("node", "component").distinct(), "node")
    )
    by_kmer = texts.mapInArrow(explode_kmers, "kmer long, component long").groupBy(
        "kmer"
    )
    shared_kmers = by_kmer.agg(
        (F.min("component") < F.max("component")).alias("differ")
    ).filter("differ")
    shared_filter = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(materialize(shared_kmers.select("kmer")))
    )
    return texts.mapInArrow(filter_by_overlap, "node long")


def _link_by_alignment(
    entries: DataFrame, words: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect every left entry to the matching entries in its group."""

    def align_tile(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}
        for left_batch, right_batch in iter_batch_pairs(
            chunk_batches(tile, "words", BYTES_PER_WORD * settings.tile_kmers)
        ):
            if edges := list(
                _links_between(left_batch, right_batch, parents, settings)
            ):
                yield pa.record_batch(
                    [pa.array(nodes, pa.int64()) for nodes in zip(*edges)],
                    names=["a", "b"],
                )

    tiles = (
        assign_tiles(materialize(entries), settings.tile_kmers)
        .drop("weight")
        .join(words, "node")
    )
    return materialize(
        tiles.groupBy(*TILE_KEYS).applyInArrow(align_tile, "a long, b long")
    )


def _links_between(
    left_batch: pa.RecordBatch,
    right_batch: pa.RecordBatch,
    parents: dict[int, int],
    settings: DuplicateSettings,
) -> Iterator[tuple[int, int]]:
    """Yield edges between matching texts, skipping pairs that are already connected or share too few words to match.

    ``parents`` is the union-find parent map of this tile's components and is updated in place.
    """
    texts = pa.Table.from_batches([right_batch, left_batch])
    num_right = len(right_batch)
    words = Kmers.of(texts["words"], 1)
    nodes = texts["node"].to_numpy()
    lengths = np.diff(words.offsets)
    component = np.array(
        [_find_root(parents, label) for label in texts["component"].to_pylist()]
    )
    word_ids = (
        pa.array(words.labelled())
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.intp)
    )
    right_ids = word_ids[: words.offsets[num_right]]
    right_offsets = words.offsets[: num_right + 1]
    is_right_only = ~right_batch["is_left"].to_numpy(zero_copy_only=False)
    for left in range(num_right, len(texts)):
        in_left = np.zeros(len(word_ids), bool)
        in_left[word_ids[words.offsets[left] : words.offsets[left + 1]]] = True
        longer = np.maximum(lengths[:num_right], lengths[left])
        max_edits = max_allowed_edits(longer, settings.min_similarity)
        has_enough_overlap = (
            longer - run_sums(in_left[right_ids], right_offsets, np.int64) <= max_edits
        )
        # Order by node id so that two texts present on both sides are compared only once.
        pending = np.flatnonzero(
            has_enough_overlap & (is_right_only | (nodes[:num_right] > nodes[left]))
        )
        while len(pending := pending[component[pending] != component[left]]):
            if len(pending) >= MIN_BATCH and lengths[left] <= MAX_BATCHED_WORDS:
                batch = pending[: WORDS_PER_BATCH // lengths[left]]
                is_match = (
                    edit_distances(words.of_text(left), list(map(words.of_text, batch)))
                    <= max_edits[batch]
                )
            else:
                (right,) = batch = pending[:1]
                is_match = [
                    banded_distance(
                        words.of_text(left), words.of_text(right), int(max_edits[right])
                    )
                    is not None
                ]
            pending = pending[len(batch) :]
            for right in batch[is_match]:
                if component[right] != component[left]:
                    parents[int(component[right])] = int(component[left])
                    component[component == component[right]] = component[left]
                    yield nodes[left], nodes[right]


def _find_root(parents: dict[int, int], component: int) -> int:
    path = []
    while component in parents:
        path.append(component)
        component = parents[component]
    parents.update(dict.fromkeys(path, component))
    return component
