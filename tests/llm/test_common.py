import re
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra import numpy as arrays

from ledgerlens.llm.common.arrays import unique_with_inverse, list_sums, stable_argsort
from ledgerlens.llm.common.groups import (
    bounded_sample,
    apply_bloom_filter,
    with_group_aggregates,
    workspace,
)
from ledgerlens.llm.common.parcels import RecordCodec, pack, unpack
from ledgerlens.llm.common.words import hash_strings, lower_words
from ledgerlens.llm.dedup.links import LinkAccumulator
from tests.llm.corpora import components

texts_strategy = st.lists(
    st.text(st.sampled_from("aAbÉ\x00 \t\n\x0b\x1c\u00a0"), max_size=30), min_size=1
)


@given(
    st.lists(
        arrays.arrays(
            st.sampled_from(["?", "u1", "i4", "i8", "u8"]), st.integers(0, 20)
        ),
        max_size=4,
    )
)
def test_pack_unpack_round_trip(input_arrays):
    unpacked = unpack(pack(*input_arrays))
    assert [(a.dtype, a.tolist()) for a in unpacked] == [
        (a.dtype, a.tolist()) for a in input_arrays
    ]


@given(
    arrays.arrays(
        "i8", st.integers(0, 30), elements=st.sampled_from([0, 1, 7, 2**40, 2**62])
    )
)
def test_sorting_is_stable_for_small_and_huge_keys(keys):
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    distinct, inverse = unique_with_inverse(keys)
    assert (
        distinct.tolist() == sorted(set(keys))
        and distinct[inverse].tolist() == keys.tolist()
    )


def test_empty_lists_sum_to_zero():
    assert list_sums(np.array([1, 2, 4]), np.array([0, 2, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


@given(texts_strategy)
def test_lower_words_splits_on_ascii_whitespace(texts):
    expected = [
        re.findall(r"[^\x20\x09-\x0d]+", text.replace("A", "a")) for text in texts
    ]
    words, counts = lower_words(pa.array(["skipped", *texts])[1:])
    assert (words.to_pylist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@given(texts_strategy)
def test_hashes_are_equal_only_for_equal_strings(strings):
    hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@given(
    st.sets(
        st.tuples(st.integers(0, 14), st.integers(0, 14)).filter(
            lambda link: link[0] < link[1]
        )
    )
)
def test_link_summary_counts_copies_and_finds_min_component_id(links):
    ids = np.arange(15) * 7 % 15
    copies = np.arange(15) % 3 + 1
    endpoints = np.array(sorted(links), np.int64).reshape(-1, 2).T
    summary = (
        LinkAccumulator(ids, copies)
        .add(*endpoints[:, ::2])
        .add(*endpoints[:, 1::2])
        .summary()
    )
    component_ids = components(ids, [(ids[src], ids[dst]) for src, dst in links])
    link_counts = [
        sum(copies[sum(link) - node] for link in links if node in link)
        for node in range(15)
    ]
    assert list(zip(*summary)) == [
        (node_id, n, component_ids[node_id])
        for node_id, n in zip(ids, link_counts)
        if n
    ]


@given(st.lists(st.sampled_from([1, 2, 63, 64, 200]), max_size=8))
def test_codec_packs_one_payload_per_key_for_any_group_size(sizes):
    keys = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(sizes)) << 33, sizes).astype(np.int64)
    )
    values = np.arange(len(keys))
    codec = RecordCodec([np.int64, np.uint8])
    payload_keys, payloads = codec.to_parcels(keys, -values, values.astype(np.uint8))
    assert sorted(payload_keys) == sorted(set(keys))
    for index, key in enumerate(payload_keys):
        ((negated, low_bytes),) = codec.of_parcels([payloads[index : index + 1]])
        assert (-negated).tolist() == values[keys == key].tolist() and (
            low_bytes == -negated % 256
        ).all()
    assert sum(
        len(low_bytes)
        for _, low_bytes in codec.of_parcels([payloads, payloads[:0], payloads], 100)
    ) == 2 * sum(sizes)


def test_group_aggregates_spread_skewed_key_across_partitions(spark, as_on_a_cluster):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    aggregated_df = with_group_aggregates(
        df, ["key"], "id", size=("sum", "1"), last=("max", "id")
    )
    hot_key_rows = (
        aggregated_df.selectExpr("*", "spark_partition_id() AS task")
        .where("key = 0")
        .collect()
    )
    assert {(row.size, row.last) for row in hot_key_rows} == {(1000, 2997)} and len(
        hot_key_rows
    ) == 1000
    assert np.bincount([row.task for row in hot_key_rows]).max() < 500


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    df = spark.range(2000)
    keys_df = spark.range(0, 2000, 10)
    for num_words, max_rows in ((1, 2000), (1 << 10, 220)):
        matched_ids = {
            row.id
            for row in apply_bloom_filter(df, keys_df, ["id"], num_words).collect()
        }
        assert matched_ids >= set(range(0, 2000, 10)) and len(matched_ids) <= max_rows


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(5000, numPartitions=n), "id", 40).collect()
        for n in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 40


def test_overlapping_workspaces_restore_settings(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(key)
    first_context = ExitStack()
    first_context.enter_context(workspace(spark))
    with workspace(spark):
        first_context.close()
        assert spark.conf.get(key) != original_value
    assert spark.conf.get(key) == original_value
