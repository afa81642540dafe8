import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm.minhash import deduplicate_documents, near_duplicates
from skyledger.llm.set_similarity import (
    verify_candidate_pairs,
    find_cross_component_candidates,
)
from skyledger.llm.shingles import MinMaxBands
from tests.llm.corpus import (
    make_documents,
    reference_components,
    reference_words,
    generate_text,
)

SHINGLE_SET_SCHEMA = "node bigint, component bigint, shingles array<bigint>"


def plain_shingles(text):
    words = reference_words(text, lower=True)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_edges(shingle_sets, threshold_percent):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def make_near_duplicates():
    """Generate chains of edited copies and texts sharing boilerplate, with many pairs near the similarity threshold."""
    rng = random.Random(4)
    texts = [generate_text(seed, 90).split() for seed in range(3)]
    for _ in range(350):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["edit"], [f"new{rng.random()}"]])
        texts.append(words)
    texts += [
        f"{generate_text(9, 80)} {generate_text(100 + i, i % 25)}".split()
        for i in range(75)
    ]
    texts += [
        generate_text(10, 400).split()[start : start + 104]
        for start in range(0, 280, 8)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("percent", [80, 85])
def test_clusters_match_brute_force_reference(spark, percent):
    texts = [
        *make_near_duplicates(),
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É b",
        "é b",
        generate_text(11, 50_000),
    ]
    texts += [
        texts[-1] + " end",
        generate_text(12, 24),
        generate_text(12, 21),
        generate_text(13, 24),
        generate_text(13, 20),
    ]
    shingle_sets = list(map(plain_shingles, texts))
    labels = reference_components(
        range(len(texts)), reference_edges(shingle_sets, percent)
    )
    result = near_duplicates(
        make_documents(spark, enumerate(texts)), percent / 100
    ).drop("text_hash")
    assert sorted(result.collect()) == [
        (i, len(shingle_sets[i]), labels[i], labels[i] == i) for i in labels
    ]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    a, b, c, d = (generate_text(seed, 80) for seed in range(4))
    expected = [(7, a), (7, b), (None, c), (9, d), (10, None), (11, None)]
    docs = make_documents(
        spark, [*expected, (7, a), (8, a + " more"), (None, c), (None, d + " more")]
    )
    deduplicated = deduplicate_documents(docs, near_duplicates(docs))
    assert Counter(deduplicated.collect()) == Counter(
        make_documents(spark, expected).collect()
    )


def test_exact_similarity_join_finds_all_cross_component_edges(spark):
    rng = random.Random(5)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(150)]
    df = spark.createDataFrame(
        [(i, i % 4, sorted(shingles)) for i, shingles in enumerate(shingle_sets)],
        SHINGLE_SET_SCHEMA,
    )
    actual = verify_candidate_pairs(find_cross_component_candidates(df, 0.8), df, 0.8)
    assert sorted(actual.collect()) == [
        (i, j) for i, j in reference_edges(shingle_sets, 80) if i % 4 != j % 4
    ]


def test_large_cluster_and_below_threshold_sets_yield_no_candidates(spark):
    cluster = [(i, 0, [*range(100), 1000 + i]) for i in range(300)]
    below_threshold = [
        (i, i, [*range(88), *range(100 * i, 100 * i + 12)]) for i in range(300, 600)
    ]
    assert (
        find_cross_component_candidates(
            spark.createDataFrame(cluster + below_threshold, SHINGLE_SET_SCHEMA), 0.85
        ).count()
        == 0
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(2**63, size=50)
    signatures = MinMaxBands(rows=50, groups=100).signatures(
        [shingles[:40], shingles[10:]]
    )
    assert (signatures[..., 0] == signatures[..., 1]).mean(axis=0) == pytest.approx(
        [0.6, 0.6], abs=0.03
    )
