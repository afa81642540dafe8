import numpy as np

from skyledger.llm.pivot_index import IndexConfig, find_near_duplicate_vectors
from tests.llm.corpus import reference_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_near_duplicates(spark, vectors, config=IndexConfig()):
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    return sorted(find_near_duplicate_vectors(vectors_df, shape=config).collect())


def test_recall_is_at_least_90_percent_just_above_threshold(spark):
    rng = np.random.default_rng(0)
    uniform = l2_normalize(rng.normal(size=(1500, 64)))
    clustered = rotate_to_cosine(uniform[[0] * 700], 0.85, rng)
    originals = np.vstack([uniform, clustered])
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosine(originals, 0.901, rng),
            rotate_to_cosine(uniform, 0.899, rng),
        ]
    )
    true_link_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    link_counts = np.array(
        [row.n_links for row in collect_near_duplicates(spark, vectors)]
    )
    assert (link_counts <= true_link_counts).all()
    for subset in (slice(0, 1500), slice(1500, 2200)):
        assert link_counts[subset].sum() >= 0.9 * true_link_counts[subset].sum()


def test_large_cluster_link_counts_are_exact_across_tiles(spark):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(400, 32)))
    tight_clusters = rotate_to_cosine(centres[[0] * 250 + [1] * 9], 0.995, rng)
    loose_clusters = rotate_to_cosine(centres[[0] * 20 + [3] * 150], 0.97, rng)
    vectors = np.vstack([centres, tight_clusters, loose_clusters, centres[[0, 0, 2]]])
    adjacency = vectors @ vectors.T >= 0.9
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]
    assert (
        collect_near_duplicates(spark, vectors, IndexConfig(block_rows=64)) == expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (23, [1.0, 1.0, 0.0]),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(
            spark.createDataFrame(
                [*enumerate(invalid_vectors), *valid_rows], VECTOR_SCHEMA
            )
        )
    )
    expected = [(i, 0, i, True) for i in (*range(len(invalid_vectors)), 23)]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )
