"""Test multi-index near-duplicate detection against brute-force pairwise vector comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from dealsift.llm import embedding_duplicates
from dealsift.llm.embedding_duplicates import IndexSettings, group_embeddings
from dealsift.llm.multi_index import MultiIndex
from dealsift.llm.vector_codes import encode_directions, may_reach_similarity
from dealsift.scaling.union_find import find_component_roots
from tests.llm.corpus import sort_by_repr, table, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    )


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_vectors_at_cosines(vectors, cosines, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def reference_adjacency_matrix(vectors):
    return (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_traversal_visits_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(5, 4)), rng.normal(size=(7, 3)))
    vectors = rng.normal(size=(50, 7))
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (index.nearest_cells(vectors, 99) == np.argsort(distances, axis=1)).all()


@pytest.mark.parametrize("dimensions", [2, 3, 64, 768])
@pytest.mark.parametrize("cosine", [0.5, 0.9, 1.0])
def test_codes_prune_distant_pairs_without_false_negatives_at_threshold(
    dimensions, cosine
):
    rng = np.random.default_rng(dimensions)
    indices = np.arange(500)
    vectors = normalize_vectors(
        rng.standard_normal((len(indices), dimensions))
        ** rng.choice([1, 5], (len(indices), 1))
    )

    def compute_candidate_mask(actual_cosine):
        paired_vectors = generate_vectors_at_cosines(
            vectors, np.full(len(indices), actual_cosine), rng
        )
        codes = encode_directions(
            pa.array([*(1e-300 * vectors), *(1e300 * paired_vectors)])
        )
        return may_reach_similarity(
            codes, indices, len(indices) + indices, cosine
        ).diagonal()

    assert (
        compute_candidate_mask(cosine).all()
        and not compute_candidate_mask(cosine - 0.3).any()
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.standard_normal((1200, 32)))
    vectors = np.vstack(
        [
            originals,
            3
            * generate_vectors_at_cosines(
                originals, rng.uniform(0.89, 0.92, 1200), rng
            ),
        ]
    )
    settings = IndexSettings(cell_rows=8, sample_rows=900)
    result = group_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())), settings
    )
    n_links = np.array([row.n_links for row in sorted(result.groups.collect())])
    true_links = reference_adjacency_matrix(vectors).sum(1)
    assert (n_links <= true_links).all() and n_links.sum() >= 0.95 * true_links.sum()
    assert (
        result.probes < 100
        and abs(result.recall - n_links.sum() / true_links.sum()) < 0.02
    )


@pytest.mark.parametrize("crowd_rows", [5, 1000])
def test_dense_cluster_and_chain_have_exact_link_counts_across_cores_and_tiles(
    spark, crowd_rows
):
    rng = np.random.default_rng(2)
    cluster = generate_vectors_at_cosines(
        np.tile(np.eye(8)[0], (150, 1)), 1 - 0.07 * rng.random(150) ** 4, rng
    )
    chain = np.array(
        [[0] * 6 + [math.cos(step / 3), math.sin(step / 3)] for step in range(12)]
    )
    vectors = rng.permutation(np.vstack([cluster, chain, np.tile(cluster[0], (80, 1))]))
    settings = IndexSettings(target_recall=1.0, crowd_rows=crowd_rows, tile_rows=10)
    actual = group_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())), settings
    ).groups.collect()
    adjacency = reference_adjacency_matrix(vectors)
    roots = find_component_roots(*np.nonzero(adjacency), len(vectors))
    assert len(set(roots)) == 2
    assert sorted(actual) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(vectors))
    ]


def test_dense_clusters_in_one_cell_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    tiled_row_counts = []
    original_in_tiles = embedding_duplicates.in_tiles
    vectors = generate_vectors_at_cosines(
        np.repeat(np.eye(8)[:3], 100, axis=0), 1 - 0.002 * rng.random(300), rng
    )

    def spy_in_tiles(*args):
        tiled_row_counts.append(original_in_tiles(*args).count())
        return original_in_tiles(*args)

    single_cell_index = MultiIndex(np.zeros((1, 4)), np.zeros((1, 4)))
    monkeypatch.setattr(
        embedding_duplicates, "_tuned_index", lambda *_: (single_cell_index, 1, None)
    )
    monkeypatch.setattr(embedding_duplicates, "in_tiles", spy_in_tiles)
    groups_df = group_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        IndexSettings(crowd_rows=20),
    ).groups
    assert sorted(groups_df.collect()) == [
        (n, 99, n - n % 100, n % 100 == 0) for n in range(300)
    ] and tiled_row_counts == [0]


def test_handles_edge_cases_and_leaves_invalid_vectors_unlinked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e-300, 1e-300]),
        (21, [1e300, 1e300]),
        (21, [1e300, 1e300]),
    ]
    rows += [
        (None, [1.0, 1.1]),
        (22, [1.0, 1.0, 0.0]),
        (23, [1.0] * 50_000),
        (24, [2.0] * 50_000),
    ]
    expected = [(n, 0, n, True) for n in [*range(12), 22]] + [
        (20, 3, 20, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    expected += [(vec_id, 3, 20, False) for vec_id in (21, 21, None)]
    assert sort_by_repr(
        group_embeddings(make_embeddings_df(spark, rows)).groups.collect()
    ) == sort_by_repr(expected)


def test_empty_input_returns_no_groups(spark):
    result = group_embeddings(make_embeddings_df(spark, []))
    assert result.groups.collect() == [] and result.recall is None
