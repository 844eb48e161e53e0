"""Solver results sent to the driver must not grow with the number of cities."""

from operator import add

import numpy as np
import pytest

from ledgerlens.models.screening import Origin, Screen
from ledgerlens.models.svr import LinearSvr
from ledgerlens.models.training import Block, FitTask, Moments, TrainingData
from ledgerlens.session import ship_package
from tests.measuring import measured


def make_random_block(num_rows: int, width: int) -> Block:
    rng = np.random.default_rng(3)
    return Block(
        np.ones(num_rows), rng.normal(size=(num_rows, width)), rng.normal(size=num_rows)
    )


def parallelize_blocks(
    spark, blocks, num_partitions: int, width: int = 0
) -> TrainingData:
    ship_package(spark)
    return TrainingData(spark.sparkContext.parallelize(blocks, num_partitions), width)


def test_summarize_over_many_partitions_sends_one_result_to_driver(spark):
    with measured(spark) as metrics:
        total = parallelize_blocks(spark, range(12), 12).summarize(
            lambda seed: np.random.default_rng(seed).random(50_000), add
        )
    assert np.array_equal(
        total, sum(np.random.default_rng(seed).random(50_000) for seed in range(12))
    )
    assert metrics.bytes_to_driver < 2 * total.nbytes


@pytest.mark.parametrize("fan_in", [2, 64])
def test_results_are_merged_in_order_and_empty_partitions_skipped(spark, fan_in):
    assert (
        parallelize_blocks(spark, list("abcde"), 9).summarize(str.upper, add, fan_in)
        == "ABCDE"
    )


def test_screen_excludes_eliminated_features():
    block = make_random_block(100, 20)
    moments = Moments.of(np.column_stack([block.features, block.revenue]))
    origin = Origin.at(
        np.zeros(3), FitTask(0, (4, 17)), moments, epsilon=0.2, most_kept=10
    )
    screen = Screen.of(origin, block)
    assert screen.near.features.shape == (10, 2) and screen.columns_of((17,)) == (1,)


def test_wide_fit_iteration_sends_half_matrix_to_driver(spark):
    data = parallelize_blocks(spark, [make_random_block(50, 300)] * 6, 6, width=300)
    data.fitted(0)
    with measured(spark) as metrics, pytest.raises(ArithmeticError):
        LinearSvr(max_passes=1).fit(data, [FitTask(0, data.features)])
    assert 0 < metrics.bytes_to_driver < 0.6 * 8 * 301**2
