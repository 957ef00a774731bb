"""Groups near-duplicate embeddings by cosine similarity, using a self-join through an inverted multi-index.

Identical vectors are indexed once. Each vector is assigned to its nearest cell (its *home* cell) and also probes the
next nearest cells for neighbours. Vectors are shuffled as quantized codes of one byte per component; full vectors are
joined in for exact comparison only where the codes cannot rule out a link. Large cells are split into tiles, and each
tile returns link counts and a spanning forest instead of pairs. Dense clusters of near duplicates (*cores*) skip
pairwise comparison: all vectors within half the threshold angle of a pivot are linked by the triangle inequality, and
only need to be counted. The same inequality prunes comparisons between cores that are far enough apart.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dealsift.llm.arrays import to_list_array
from dealsift.llm.corpus import TILE_KEYS, bounded_sample, in_tiles, working_space
from dealsift.llm.multi_index import BLOCK_ROWS, MultiIndex, unit_vectors
from dealsift.llm.vector_codes import encode_directions, may_reach_similarity
from dealsift.scaling.graphs import connected_components
from dealsift.scaling.skew import skew_join
from dealsift.scaling.union_find import find_component_roots
from dealsift.sources.scratch import materialize

MIN_CODEWORDS, MIN_SAMPLE_PER_CODEWORD = 4, 8
# In radians; far larger than the error in an angle computed from a rounded cosine.
ROUNDING_MARGIN = 1e-5
MAX_MISSED_DRAWS = 3
NO_CORE = -1

_TILE_ENTRY_COLUMNS = (*TILE_KEYS, "node", "is_left", "at_home")


@dataclass(frozen=True)
class IndexSettings:
    """All vectors are indexed; ``sample_rows`` of them fit the codebooks, and ``recall_queries`` of those test recall.

    The ``cell_rows`` default reflects that shuffling a vector to one more cell costs about a thousand comparisons.
    """

    min_cosine: float = 0.9
    target_recall: float = 0.97
    sample_rows: int = 20_000
    recall_queries: int = 1000
    cell_rows: int = 1000
    crowd_rows: int = 2000
    tile_rows: int = 1024
    seed: int = 0


class EmbeddingGroups(NamedTuple):
    """The groups, the number of cells probed per vector, and the measured recall (None if no query had a neighbour)."""

    groups: DataFrame
    probes: int
    recall: float | None


def group_embeddings(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> EmbeddingGroups:
    """Link the rows ``(vec_id, embedding)`` whose double-precision cosine similarity is at least ``min_cosine``.

    ``groups`` has one row per input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether it has that id). There are no false positives. The
    probe count is tuned to reach ``target_recall`` for neighbours exactly at the threshold, and increased if a
    brute-force search with sample queries measures lower recall.

    A vector that is null, empty or zero, or has a null or non-finite component, has no links, and vectors of different
    lengths never link. Identical vectors always link, including duplicate rows. A row with a null id is not ``kept``.
    Other columns are ignored, and empty input returns no rows.
    """
    rows = embeddings.select(
        col("vec_id").cast("long"),
        "embedding",
        _vector_digest("embedding").alias("digest"),
    )
    with working_space(embeddings.sparkSession) as save_result:
        by_digest = rows.filter(isnotnull("digest")).groupBy("digest")
        vectors = by_digest.agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        vectors = materialize(vectors.withColumn("node", monotonically_increasing_id()))
        index, probes, recall = _tuned_index(vectors, settings)
        matches = materialize(_compare_in_cells(vectors, index, probes, settings))
        grouped = skew_join(
            rows.drop("embedding"),
            _connected_components(vectors, matches),
            ["digest"],
            "left",
            row_key=["vec_id"],
        )
        component_id = coalesce("component_id", "vec_id")
        groups = grouped.select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
        )
        return EmbeddingGroups(save_result(groups), probes, recall)


def _vector_digest(column: str) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = forall(
        column, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    hashes = [xxhash64(lit(half), column).alias(half) for half in ("high", "low")]
    return when(is_finite & exists(column, lambda value: value != 0), struct(*hashes))


def _tuned_index(
    vectors: DataFrame, settings: IndexSettings
) -> tuple[MultiIndex, int, float | None]:
    """Fit the index and return it with the number of cells to probe and the recall measured at that setting."""
    sampled = bounded_sample(vectors, "digest", settings.sample_rows).select(
        "node", "embedding", size("embedding")
    )
    nodes, embeddings, lengths = sampled.toArrow().columns
    if not len(nodes):
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1))), 1, None
    dimensions = np.bincount(lengths.to_numpy()).argmax()
    has_modal_length = lengths.to_numpy() == dimensions
    sample = unit_vectors(embeddings.filter(has_modal_length), dimensions)
    nodes = nodes.to_numpy()[has_modal_length]

    rng = np.random.default_rng(settings.seed)
    n_codewords = max(math.sqrt(vectors.count() / settings.cell_rows), MIN_CODEWORDS)
    index = MultiIndex.fit(
        sample, math.ceil(min(n_codewords, len(sample) / MIN_SAMPLE_PER_CODEWORD)), rng
    )
    probes = index.probes_for_recall(
        sample, settings.min_cosine, settings.target_recall, rng
    )
    query_slice = slice(settings.recall_queries)
    while True:
        recall = _measure_recall(
            vectors,
            sample[query_slice],
            nodes[query_slice],
            index,
            probes,
            settings.min_cosine,
        )
        if recall is None or recall >= settings.target_recall or probes == index.cells:
            return index, probes, recall
        probes = min(2 * probes, index.cells)


def _measure_recall(
    vectors: DataFrame,
    queries: np.ndarray,
    query_nodes: np.ndarray,
    index: MultiIndex,
    probes: int,
    min_cosine: float,
) -> float | None:
    """Return the fraction of the queries' links that the index finds, using brute-force search as ground truth."""
    query_cells = index.nearest_cells(queries, probes)

    def probes_home_cell(
        source_cells: np.ndarray, target_cells: np.ndarray
    ) -> np.ndarray:
        is_probed = np.zeros((len(source_cells), len(target_cells)), bool)
        for probed_cells in np.where(
            source_cells >= source_cells[:, :1], source_cells, -1
        ).T:
            is_probed |= probed_cells[:, None] == target_cells[:, 0]
        return is_probed

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[i : i + BLOCK_ROWS]
            for batch in batches
            for i in range(0, len(batch), BLOCK_ROWS)
        ):
            normalized = unit_vectors(block["embedding"], index.dimensions)
            is_linked = (normalized @ queries.T >= min_cosine) & (
                block["node"].to_numpy()[:, None] != query_nodes
            )
            has_link = is_linked.any(axis=1)
            cells = index.nearest_cells(normalized[has_link], probes)
            is_probed = (
                probes_home_cell(cells, query_cells)
                | probes_home_cell(query_cells, cells).T
            )
            yield pa.record_batch(
                {
                    "links": [is_linked.sum()],
                    "found": [(is_linked[has_link] & is_probed).sum()],
                }
            )

    comparable = vectors.filter(size("embedding") == index.dimensions).select(
        "node", "embedding"
    )
    counts = comparable.mapInArrow(count_links, "links long, found long")
    return counts.agg(try_divide(F.sum("found"), F.sum("links"))).first()[0]


def _compare_in_cells(
    vectors: DataFrame, index: MultiIndex, probes: int, settings: IndexSettings
) -> DataFrame:
    """Return ``(node, root, links)`` per tile: a vector, its local component root, and its link count in that tile.

    A vector only probes cells with an id at or above its home cell's, so each pair is compared in at most one cell.
    """

    @arrow_udf("array<long>")
    def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
        cells = index.nearest_cells(unit_vectors(embeddings, index.dimensions), probes)
        return to_list_array(cells.ravel(), np.arange(len(cells) + 1) * probes)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, settings.min_cosine)

    assigned = materialize(
        vectors.select("node", find_nearest_cells("embedding").alias("cells"))
    )
    assigned = assigned.withColumn("home", col("cells")[0])
    probe_side = assigned.withColumn("cell", explode("cells")).filter(
        col("cell") >= col("home")
    )
    index_side = assigned.withColumn("cell", col("home"))
    entries = probe_side.withColumn("is_left", lit(True)).unionByName(
        index_side.withColumn("is_left", lit(False))
    )
    cores = _find_cores(probe_side.drop("cells"), vectors, index.dimensions, settings)
    entries = entries.join(
        cores.select("cell", "node", "pivot"), ["cell", "node"], "left"
    ).fillna({"pivot": NO_CORE})
    neighbor_cores = materialize(
        _find_neighbor_cores(cores, vectors, index.dimensions, settings.min_cosine)
    )
    entries = skew_join(
        entries, neighbor_cores, ["cell", "pivot"], "left", row_key=["node"]
    )
    # Each core in a cell is a group. The cell's other indexed vectors form one more, which every probe searches.
    targets = coalesce(array_append("hosts", lit(NO_CORE).cast("long")), lit([NO_CORE]))
    entries = entries.withColumn(
        "host", explode(when(col("is_left"), targets).otherwise(array("pivot")))
    )
    group = (
        when(col("host") == NO_CORE, -1 - col("cell"))
        .otherwise(col("host"))
        .alias("group")
    )
    is_home_cell = (col("home") == col("cell")).alias("at_home")
    entries = materialize(
        entries.select(group, "node", "is_left", is_home_cell, lit(1).alias("weight"))
    )
    tiles = materialize(
        _filter_candidates(
            in_tiles(entries, settings.tile_rows), vectors, settings.min_cosine
        )
    )
    candidates = tiles.join(
        vectors.select(
            "node", "copies", "embedding", size("embedding").alias("length")
        ),
        "node",
    )
    tile_links = candidates.groupBy(*TILE_KEYS, "length").applyInArrow(
        compare, "node long, root long, links long"
    )
    return tile_links.unionByName(_links_within_cores(cores))


def _filter_candidates(
    tiles: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Keep the entries whose quantized codes cannot rule out a link within their tile."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        left, right, pair_mask = _split_tile_sides(tile)
        may_link = (
            may_reach_similarity(tile["code"], left, right, min_cosine) & pair_mask
        )
        return tile.select(_TILE_ENTRY_COLUMNS).take(
            np.append(left[may_link.any(axis=1)], right[may_link.any(axis=0)])
        )

    entries = tiles.select(*_TILE_ENTRY_COLUMNS)
    code = arrow_udf(encode_directions, "binary")("embedding").alias("code")
    encoded = entries.join(
        vectors.select("node", code, size("embedding").alias("length")), "node"
    )
    return encoded.groupBy(*TILE_KEYS, "length").applyInArrow(
        prefilter_tile, entries.schema.toNullable()
    )


def _find_cores(
    probe_side: DataFrame, vectors: DataFrame, dimensions: int, settings: IndexSettings
) -> DataFrame:
    """Find the *cores* of dense cells: probing and indexed vectors within half the threshold ``angle`` of a ``pivot``.

    Pivots are sampled from indexed vectors not yet in a core, until few remain or several rounds find no large core.
    """
    comparable = vectors.filter(size("embedding") == dimensions).select(
        "node", "copies", "embedding"
    )
    centres = comparable.select(
        col("node").alias("pivot"), col("embedding").alias("centre")
    )
    cores_by_round = []
    unassigned = probe_side
    misses = 0
    while misses < MAX_MISSED_DRAWS:
        by_cell = unassigned.filter(col("cell") == col("home")).groupBy("cell")
        sample_hash = xxhash64(lit(len(cores_by_round)), "node")
        sampled = by_cell.agg(
            count("*").alias("n"), min_by("node", sample_hash).alias("pivot")
        )
        pivots = materialize(
            sampled.filter(col("n") > settings.crowd_rows).join(centres, "pivot")
        )
        candidates = skew_join(unassigned, pivots, ["cell"], row_key=["node"]).join(
            comparable, "node"
        )
        with_angles = candidates.withColumn(
            "angle", _angle("embedding", "centre", dimensions)
        )
        members = with_angles.filter(
            col("angle") < math.acos(settings.min_cosine) / 2 - ROUNDING_MARGIN
        )
        cores_by_round.append(
            materialize(
                members.select("cell", "home", "node", "copies", "pivot", "angle")
            )
        )
        cores = reduce(DataFrame.unionByName, cores_by_round)
        max_core_size = (
            cores_by_round[-1].groupBy("pivot").count().agg(F.max("count")).first()[0]
        )
        if max_core_size is None:
            break
        misses = 0 if 4 * max_core_size > settings.crowd_rows else misses + 1
        unassigned = probe_side.join(cores, ["cell", "node"], "left_anti")
    return cores


def _find_neighbor_cores(
    cores: DataFrame, vectors: DataFrame, dimensions: int, min_cosine: float
) -> DataFrame:
    """Return ``(cell, pivot, hosts)``: the other cores that members of each core, or of ``NO_CORE``, may link to."""
    balls = cores.groupBy("cell", "pivot").agg(F.max("angle").alias("radius"))
    balls = materialize(
        balls.join(vectors.select(col("node").alias("pivot"), "embedding"), "pivot")
    )
    other_balls = balls.withColumnsRenamed(
        {"pivot": "host", "radius": "host_radius", "embedding": "centre"}
    )
    gap = _angle("embedding", "centre", dimensions) - col("radius") - col("host_radius")
    core_pairs = balls.join(other_balls, "cell").filter(col("pivot") != col("host"))
    core_pairs = core_pairs.filter(
        gap <= math.acos(min_cosine) + ROUNDING_MARGIN
    ).select("cell", "pivot", "host")
    no_core_pairs = other_balls.select("cell", lit(NO_CORE).alias("pivot"), "host")
    return (
        core_pairs.unionByName(no_core_pairs)
        .groupBy("cell", "pivot")
        .agg(collect_list("host").alias("hosts"))
    )


def _angle(first: str, second: str, dimensions: int) -> Column:
    @arrow_udf("double")
    def compute_angle(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            np.arccos(
                (unit_vectors(a, dimensions) * unit_vectors(b, dimensions))
                .sum(axis=1)
                .clip(-1, 1)
            )
        )

    return compute_angle(first, second)


def _links_within_cores(cores: DataFrame) -> DataFrame:
    """Count links within cores: a vector indexed in the cell links to all other members, a probe to indexed ones."""
    is_home_cell = col("cell") == col("home")
    core_sizes = cores.groupBy("pivot").agg(
        F.sum("copies").alias("everyone"),
        F.sum(when(is_home_cell, col("copies"))).alias("residents"),
    )
    link_count = when(is_home_cell, col("everyone") - col("copies")).otherwise(
        col("residents")
    )
    with_sizes = skew_join(cores, core_sizes, ["pivot"], row_key=["node"])
    return with_sizes.select(
        "node", col("pivot").alias("root"), link_count.alias("links")
    )


def _split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask of the pairs to count.

    Two vectors with the same home cell are paired in both orders, so the mask keeps only one.
    """
    nodes, is_home_cell, is_left = (
        tile[name].to_numpy() for name in ("node", "at_home", "is_left")
    )
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    return left, right, ~is_home_cell[left, None] | (nodes[left, None] < nodes[right])


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    normalized = unit_vectors(tile["embedding"], tile["length"][0].as_py())
    left, right, pair_mask = _split_tile_sides(tile)
    rows, columns = np.nonzero(
        (normalized[left] @ normalized[right].T >= min_cosine) & pair_mask
    )
    a, b = left[rows], right[columns]
    links = (
        np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    ).astype(np.int64)
    return pa.table(
        {
            "node": nodes,
            "root": nodes[find_component_roots(a, b, len(tile))],
            "links": links,
        }
    ).filter(links > 0)


def _connected_components(vectors: DataFrame, found: DataFrame) -> DataFrame:
    """Return ``(digest, n_links, component_id)`` for every distinct vector."""
    components = connected_components(
        found.select(col("node").alias("a"), col("root").alias("b"))
    )
    link_counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = vectors.join(link_counts, "node", "left").join(components, "node", "left")
    members = materialize(
        members.select(
            "digest",
            "first_id",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return skew_join(members, min_ids, ["component"], row_key=["digest"]).select(
        "digest", "n_links", "component_id"
    )
