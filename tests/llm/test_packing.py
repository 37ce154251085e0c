"""Test best-fit packing against a linear search, and written shards against their source documents."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from waferlytics.llm import queries
from waferlytics.llm.best_fit import best_fit_decreasing
from waferlytics.llm.packing import PackingFormat, read_packed, write_packed

SCHEMA = "doc_id long, ids array<int>"


def validate_and_extract_segments(sequences, fmt):
    """Validate position IDs and padding, then return ``(doc_id, offset, ids)`` for each segment."""
    segments = []
    for row in sequences:
        ids, positions = (np.frombuffer(buffer, fmt.dtype) for buffer in row[3:5])
        assert len(ids) == fmt.length and row.cu_seqlens[0] == 0
        assert row.cu_seqlens[-1] == row.n_tokens
        assert (ids[row.n_tokens :] == fmt.end_id).all() and not positions[
            row.n_tokens :
        ].any()
        bounds = zip(row.cu_seqlens, row.cu_seqlens[1:])
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, bounds, strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            segments.append((doc_id, offset, ids[start:end].tolist()))
    return segments


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_assigns_each_item_to_best_fitting_bin(case):
    capacity, sizes = case
    bins, starts = best_fit_decreasing(np.array(sizes, int), capacity)
    free_space = {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit_space = min(
            (space for space in free_space.values() if space >= sizes[item]),
            default=capacity,
        )
        assert (
            free_space.get(bins[item], capacity)
            == best_fit_space
            == capacity - starts[item]
        )
        free_space[bins[item]] = best_fit_space - sizes[item]


def test_shard_loads_as_numpy_matrix(spark, folder):
    rows = [(1, [1]), (2, [2] * 4), (3, [3] * 2), (4, [4] * 9)]
    output_dir = folder / "with space"
    docs_df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    shard_name = write_packed(docs_df, output_dir, PackingFormat(9, 8)).first().name
    assert np.load(f"{output_dir}/{shard_name}.ids.npy", mmap_mode="r").tolist() == [
        [4, 4, 4, 4, 4, 4, 4, 4],
        [2, 2, 2, 2, 9, 3, 3, 9],
        [1, 9, 4, 9, 9, 9, 9, 9],
    ]
    index = np.load(f"{output_dir}/{shard_name}.segments.npz")
    assert index["position_ids"][1].tolist() == [0, 1, 2, 3, 4, 0, 1, 2]
    assert index["cu_seqlens"].tolist() == [0, 8, 0, 5, 8, 0, 2, 4]


def test_edge_case_rows_and_large_token_ids_round_trip_through_small_shards(
    spark, folder
):
    fmt = PackingFormat(end_id=70_000, length=4, shard_tokens=5)
    end_id = 70_000
    rows = [
        (1, None),
        (2, []),
        (None, [7, None]),
        (3, [69_999]),
        (3, [69_999]),
        (4, [*range(8)]),
    ]
    docs_df = (
        spark.createDataFrame(rows, SCHEMA)
        .coalesce(1)
        .withColumn("shard", lit("other"))
    )
    assert write_packed(docs_df, folder, fmt).count() > 2
    expected = [
        (1, 0, [end_id]),
        (2, 0, [end_id]),
        (None, 0, [7, end_id]),
        *[(3, 0, [69_999, end_id])] * 2,
    ]
    expected += [(4, 0, [0, 1, 2, 3]), (4, 4, [4, 5, 6, 7]), (4, 8, [end_id])]
    # An orphan file from a failed task attempt is not in the manifest, so it is never read.
    (folder / "0000000-0000-attempt0.ids.npy").create("cut off")
    actual = validate_and_extract_segments(read_packed(folder).collect(), fmt)
    assert sorted(actual, key=str) == sorted(expected, key=str)
    with pytest.raises(AnalysisException):
        write_packed(docs_df, folder, fmt)


def test_empty_input_writes_no_shards(spark, folder):
    assert (
        write_packed(
            spark.createDataFrame([], SCHEMA), folder, PackingFormat(9)
        ).count()
        == 0
    )
    assert read_packed(folder).count() == 0


def test_sample_corpus_packs_losslessly_with_little_padding(
    spark, sample_dir, tiktoken_ids
):
    fmt = PackingFormat(50_256)
    sequences = queries.packed_sequences(spark, sample_dir).collect()
    ids_by_doc = defaultdict(list)
    for doc_id, offset, ids in sorted(validate_and_extract_segments(sequences, fmt)):
        assert offset == len(ids_by_doc[doc_id]) and offset % fmt.length == 0
        ids_by_doc[doc_id] += ids
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    expected = ([*tiktoken_ids(text), fmt.end_id] for text in docs_pdf.text)
    assert ids_by_doc == dict(zip(docs_pdf.doc_id, expected))
    assert sum(row.n_tokens for row in sequences) > 0.98 * len(sequences) * fmt.length
