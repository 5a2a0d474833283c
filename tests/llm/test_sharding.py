import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barframe.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import as_multiset, collect_as_multiset, edge_case_rows, table


def expected_shard_positions(n_rows, n_shards):
    return as_multiset((i % n_shards, i // n_shards) for i in range(n_rows))


@pytest.mark.parametrize("n_shards", [1, 4, 24])
def test_written_shards_contain_all_edge_case_rows_in_contiguous_slots(
    spark, tmp_path, n_shards
):
    stored = write_shards(
        table(spark, edge_case_rows()), str(tmp_path / "shards"), n_shards
    )
    assert collect_as_multiset(stored, "doc_id", "text", "source") == as_multiset(
        edge_case_rows()
    )
    assert collect_as_multiset(stored, "shard", "slot") == expected_shard_positions(
        len(edge_case_rows()), n_shards
    )


def test_shuffle_of_sorted_input_is_uniform_and_reproducible(spark):
    df = spark.range(0, 20_003, numPartitions=5)
    sharded = shuffle_into_shards(df, 10, is_stored=True)
    assignments = sharded.toArrow().to_pandas()
    assert as_multiset(
        zip(assignments.shard.tolist(), assignments.slot.tolist())
    ) == expected_shard_positions(20_003, 10)
    for bucket in (assignments.shard, assignments.slot * 10 // 2001):
        observed = np.histogram2d(assignments.id * 20 // 20_003, bucket, (20, 10))[0]
        # Chi-square statistic with 171 degrees of freedom. The lower bound rejects overly regular assignments.
        assert 110 < ((observed - observed.mean()) ** 2 / observed.mean()).sum() < 245
    assert collect_as_multiset(
        shuffle_into_shards(df, 10, is_stored=True), "*"
    ) == collect_as_multiset(sharded, "*")
    assert collect_as_multiset(
        shuffle_into_shards(df, 10, seed=1, is_stored=True), "*"
    ) != collect_as_multiset(sharded, "*")


def test_samples_follow_hypergeometric_distribution(spark):
    n_good, n_bad, n_draws = (lit(value).cast("long") for value in (7, 12, 9))
    observed = Counter(
        dict(
            spark.range(40_000)
            .groupBy(sample_hypergeometric(n_good, n_bad, n_draws, col("id")))
            .count()
            .collect()
        )
    )
    for k in range(9):
        probability = math.comb(7, k) * math.comb(12, 9 - k) / math.comb(19, 9)
        assert abs(observed[k] - 40_000 * probability) <= 4 * math.sqrt(
            40_000 * probability
        )


def test_communication_matrix_has_exact_row_and_column_sums_beyond_32_bits(spark):
    counts = [3_000_000_000, 1, 2_500_000_001, *range(1, 70)]
    blocks = spark.createDataFrame(list(enumerate(counts)), "block int, count long")
    matrix = np.diff(
        [
            row.ends
            for row in sample_communication_matrix(blocks, 3, 0)
            .orderBy("block")
            .collect()
        ],
        prepend=0,
    )
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == counts
    assert matrix.sum(axis=0).tolist() == [
        (sum(counts) + 2 - shard) // 3 for shard in range(3)
    ]
    assert 0 < np.abs(matrix[0] - 1e9).max() < 100_000
