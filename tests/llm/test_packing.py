import itertools
import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from herdline.llm import queries
from herdline.llm.bin_slack import pack_bins, solve_subset_sum
from herdline.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
)
from herdline.llm.tokenizing import Encoder, WordCache, load_tokenizer, read_tokenizer
from tests.llm.corpus import (
    edge_case_texts,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

histograms = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4)


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = load_tokenizer(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition)


def sequence_lengths(chunks, capacity):
    """Return each sequence's token count, asserting that its chunks are contiguous and fit within the capacity."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@given(histograms, st.integers(0, 70))
def test_subset_sum_is_optimal(histogram, capacity):
    choices = itertools.product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    counts = solve_subset_sum(sorted(histogram), histogram, capacity)
    assert counts <= Counter(histogram)
    assert sum(counts.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


@given(histograms, st.sampled_from([1, 10**12]))
def test_packs_each_item_exactly_once_at_any_scale(histogram, scale):
    remaining = Counter({length: count * scale for length, count in histogram.items()})
    for pattern, num_bins in pack_bins(dict(remaining), 30):
        assert sum(pattern.elements()) <= 30
        remaining.subtract(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert not any(remaining.values())


def test_pack_bins_outperforms_first_fit_decreasing():
    assert list(pack_bins({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 2)]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=3))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    assert [
        ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ] == list(map(ids_of, texts))


@pytest.mark.parametrize("max_bytes, computed", [(2**20, 4), (0, 6)])
def test_word_cache_avoids_recomputation_until_full(max_bytes, computed):
    cache_misses = []

    def to_uppercase(words):
        cache_misses.extend(words)
        return [word.upper().encode() for word in words]

    cache = WordCache(to_uppercase, max_bytes)
    for text in ("a b b c", "", "a c d"):
        assert (
            cache.translate(pa.array([text], pa.large_string()))[0].tobytes()
            == text.upper().encode()
        )
    assert len(cache_misses) == computed


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    spec = json.loads(read_tokenizer(queries.COUNTING_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(spec)).encode(
        pa.array(["one, two."], pa.large_string())
    )
    assert ids.tolist() == load_tokenizer(json.dumps(spec)).encode("one, two.").ids


def test_packed_sequences_query_on_sample_data(spark, data_dir, ids_of):
    expected = []
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        ids = np.array([*ids_of(text), 2], "<u4")
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    chunks = queries.packed_sequences(spark, data_dir).collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    lengths = sequence_lengths(chunks, 4096)
    assert sum(lengths) > 0.99 * 4096 * len(lengths)


def test_pack_and_assemble_round_trip_with_edge_case_rows(spark, definition, ids_of):
    rng = random.Random(1)
    rows = [(doc_id, prose(rng, rng.randint(1, 40))) for doc_id in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (None, "no id"),
        rows[0],
        (1, "same id"),
        (62, prose(rng, 100_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs_df,
        definition,
        100,
        2,
        keep=[name for name in docs_df.columns if name != "text"],
    )
    chunks = packed_df.collect()
    sequence_lengths(chunks, 100)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 100, 0).collect()
    }
    actual = [
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in chunks
    ]
    encoded_docs = [(doc_id, [*ids_of(text), 2]) for doc_id, text in rows]
    expected = [
        (doc_id, start, ids[start : start + 100])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 100)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("checksum_only", [False, True])
def test_splits_chunks_just_over_half_capacity_to_reduce_padding(
    spark, definition, ids_of, checksum_only
):
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(rng.choices(["one", "two", "red"], k=130))
        for doc_id in [None, *range(600)]
    }
    texts |= {600: None, 601: prose(rng, 1000)}
    docs_df = with_conflicting_columns(documents(spark, texts.items()))
    keep_columns = [name for name in docs_df.columns if name != "text"]
    chunks = pack_documents(
        docs_df, definition, 256, 2, keep=keep_columns, checksum_only=checksum_only
    ).collect()
    lengths = sequence_lengths(chunks, 256)
    assert sum(lengths) > 0.99 * 256 * len(lengths)

    encoded_docs = {
        doc_id: np.array([*ids_of(text), 2], "<u4") for doc_id, text in texts.items()
    }
    offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = encoded_docs[chunk.doc_id][chunk.start :][: chunk.length]
        assert (chunk.start, chunk.doc_tokens) == (
            offsets[chunk.doc_id],
            len(encoded_docs[chunk.doc_id]),
        )
        assert (
            chunk.ids_crc32 == zlib.crc32(ids)
            if checksum_only
            else chunk.ids == ids.tobytes()
        )
        offsets[chunk.doc_id] += chunk.length
    assert offsets == {doc_id: len(ids) for doc_id, ids in encoded_docs.items()}
    assert sum(chunk.length == 256 for chunk in chunks) == len(encoded_docs[601]) // 256


def test_documents_are_not_split_when_padding_is_unlimited(spark, definition):
    docs_df = documents(spark, [(doc_id, "one two red one") for doc_id in range(20)])
    assert (
        sequence_lengths(
            pack_documents(docs_df, definition, 8, 2, padding_target=1).collect(), 8
        )
        == [5] * 20
    )


def test_pads_sequence_unless_length_is_power_of_two(spark):
    token_bytes = (1).to_bytes(4, "little")
    packed_df = spark.createDataFrame(
        [(0, 0, 3, token_bytes * 3), (1, 0, 4, token_bytes * 4)],
        ["sequence_id", "offset", "length", "ids"],
    )
    rows = assemble_sequences(packed_df, 6, 9).orderBy("sequence_id").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        [1, 1, 1, 9, 9, 9],
        [1, 1, 1, 1],
    ]


def test_assignment_of_skewed_lengths_is_independent_of_partitioning(
    spark, many_partitions
):
    chunks_df = spark.range(3000).withColumn(
        "length", when(col("id") % 3 == 0, 7).otherwise(col("id") % 64 + 1)
    )
    assignments = assign_chunks_to_sequences(chunks_df, 64, lane_rows=50).collect()
    assert sum(length < 64 for length in sequence_lengths(assignments, 64)) < 150
    assert_same_rows(
        assign_chunks_to_sequences(chunks_df.repartition(5), 64, lane_rows=50),
        assignments,
    )


def test_handles_empty_table_and_rejects_oversized_chunk(spark, definition):
    assert pack_documents(documents(spark, []), definition, 8, 2).count() == 0
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_chunks_to_sequences(spark.range(1).withColumn("length", lit(9)), 8)
