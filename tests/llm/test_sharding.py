import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm.sharding import assign_shards, communication_matrix, write_shards
from tests.llm.corpus import assert_native_plan, make_documents


@pytest.mark.parametrize("n_rows", [0, 3, 5003])
def test_shards_have_exact_sizes_and_contiguous_slots(spark, n_rows):
    rows = [
        (None, None) if i % 3 == 0 else (i // 2, "same text") for i in range(n_rows)
    ]
    sharded_df = assign_shards(make_documents(spark, rows), 7)
    assert_native_plan(sharded_df)
    result = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert sorted(row.slot * 7 + row.shard for row in result) == list(range(n_rows))


def test_row_order_is_random_reproducible_and_preserved_on_write(spark, tmp_path):
    docs = make_documents(spark, [(i, "") for i in range(4000)])
    assignments = sorted(
        assign_shards(docs, 4).select("doc_id", "shard", "slot").collect()
    )
    assert np.abs(np.corrcoef(np.array(assignments).T) - np.eye(3)).max() < 0.06
    write_shards(assign_shards(docs.repartition(5), 4), str(tmp_path / "shards"))
    shard_tables = [
        pq.read_table(file, columns=["doc_id"])
        for file in sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    ]
    expected_ids = [row.doc_id for row in sorted(assignments, key=lambda row: row[1:])]
    assert [
        doc_id for table in shard_tables for doc_id in table["doc_id"].to_pylist()
    ] == expected_ids


def test_communication_matrix_matches_uniform_permutation_distribution():
    sizes, n_trials = [3, 0, 2, 1], 4000
    matrix_counts = Counter(
        tuple(communication_matrix(sizes, 2, seed).ravel()) for seed in range(n_trials)
    )
    normalizer = math.prod(map(math.factorial, [*sizes, 3, 3])) / math.factorial(6)
    for cells, count in matrix_counts.items():
        assert count / n_trials == pytest.approx(
            normalizer / math.prod(map(math.factorial, cells)), abs=0.025
        )


def test_communication_matrix_is_exact_above_one_billion_rows():
    sizes = [30_000_000_000, 7, 12_000_000_001]
    matrix = communication_matrix(sizes, 24, 0)
    assert (
        matrix.sum(axis=1).tolist() == sizes
        and np.ptp(matrix.sum(axis=0)) == 1
        and matrix.min() >= 0
    )
