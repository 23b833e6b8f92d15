"""Tests for encoder parity with the tokenizer, token attribution to sections and token shard round trips."""

import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwright.llm import encoding
from feedwright.llm.encoding import (
    DEFAULT_TOKENIZER,
    ByteLevelEncoder,
    Encoder,
    create_encoder,
)
from feedwright.llm.queries import (
    read_table,
    sentence_token_counts,
    token_shard_checksums,
)
from feedwright.llm.token_counts import (
    count_field_tokens,
    split_lines,
    count_section_tokens,
)
from feedwright.llm.token_shards import TokenShards, part_count, write_token_shards
from feedwright.llm.wavelet import WaveletMatrix
from feedwright.session import get_shuffle_partitions
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

# Fragments for building synthetic text, chosen because they affect a tokenizer's word boundaries.
EDGE_CASE_FRAGMENTS = [
    *"ab's.,!1 \n\t\r",
    "  ",
    "é",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u3000",
    "漢",
    "\U0001f600",
    "\x1c",
    "<|endoftext|>",
    " the",
]


def generate_edge_case_texts(count, longest=40):
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(longest)))
        for _ in range(count)
    ]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_byte_level_encoder_matches_reference_ids_and_spans(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_PIECES", 500)
    tokenizer_json = (tokenizer_dir / DEFAULT_TOKENIZER).read_text(encoding="utf-8")
    fast_encoder = create_encoder(tokenizer_json)
    reference_encoder = Encoder(tokenizer_json)
    assert isinstance(fast_encoder, ByteLevelEncoder)
    for texts in (
        [None],
        [""],
        generate_edge_case_texts(3000),
        generate_edge_case_texts(2000),
        [generate_text(1, 500), None, "x"],
    ):
        batch = pa.array(["sliced off", *texts], pa.string())[1:]
        np.testing.assert_equal(fast_encoder.ids(batch), reference_encoder.ids(batch))
        np.testing.assert_equal(
            fast_encoder.spans(batch), reference_encoder.spans(batch)
        )


@pytest.mark.parametrize("added_tokens", [[], ["qzq"]])
def test_ids_match_reference_for_all_one_and_two_byte_characters(
    tokenizer, added_tokens
):
    extended_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    extended_tokenizer.add_tokens(added_tokens)
    batch = pa.array(
        [f"{chr(code)}a the{chr(code)}s {chr(code) * 3} aqzqa" for code in range(0x800)]
    )
    np.testing.assert_equal(
        create_encoder(extended_tokenizer.to_str()).ids(batch),
        Encoder(extended_tokenizer.to_str()).ids(batch),
    )


@pytest.mark.parametrize(
    ("rule", "file"),
    [
        ("largest", DEFAULT_TOKENIZER),
        ("first", DEFAULT_TOKENIZER),
        ("last", "word_bpe_49k.json"),
    ],
)
def test_section_attribution_matches_brute_force(spark, tokenizer_dir, rule, file):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / file))
    section_texts = generate_edge_case_texts(900, longest=4)
    rows = [(i, section_texts[i : i + 6]) for i in range(0, 900, 6)] + [
        (-1, ["inter", "", "n", "ational"])
    ]
    docs_df = spark.createDataFrame(rows, "doc_id int, pieces array<string>").coalesce(
        2
    )
    rows_by_id = {
        row.doc_id: row
        for row in count_section_tokens(
            docs_df, F.col("pieces"), rule, str(tokenizer_dir / file)
        ).collect()
    }
    for doc_id, sections in rows:
        bounds = list(pairwise(accumulate(map(len, sections), initial=0)))
        expected = [[start, end, 0, 0] for start, end in bounds]
        for start, end in tokenizer.encode(
            "".join(sections), add_special_tokens=False
        ).offsets:
            overlaps = [
                min(end, section_end) - max(start, section_start)
                for section_start, section_end in bounds
            ]
            overlapping = [i for i, overlap in enumerate(overlaps) if overlap > 0]
            section_index = {
                "first": overlapping[0],
                "last": overlapping[-1],
                "largest": overlaps.index(max(overlaps)),
            }[rule]
            expected[section_index][2] += 1
            expected[section_index][3] += len(overlapping) > 1
        assert list(map(list, rows_by_id[doc_id].sections)) == expected
    assert rows_by_id[-1].n_crossing == 1


def test_tokens_of_concatenated_text_are_attributed_to_fields(spark):
    docs_df = spark.createDataFrame(
        [(1, "Hello", "big world"), (2, None, "world")],
        "doc_id int, title string, body string",
    )
    counts_df = count_field_tokens(
        docs_df.coalesce(1), ["title", "body"], separator=" "
    )
    assert sorted(counts_df.collect()) == [
        (1, 3, {"title": 1, "body": 2}),
        (2, 1, {"title": 0, "body": 1}),
    ]


def test_token_counts_for_edge_case_rows(odd_documents, no_documents, tokenizer):
    actual = sorted(count_section_tokens(odd_documents, split_lines()).collect())
    docs_with_id = [
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
    ]
    assert [row[:3] for row in actual] == [
        (doc_id, len(text), len(encode_token_ids(tokenizer, text)))
        for doc_id, text in docs_with_id
    ]
    assert all(
        sum(section.n_tokens for section in row.sections) == row.n_tokens
        for row in actual
    )
    assert [len(row.sections) for row in actual[:3]] == [0, 1, 2]
    assert count_section_tokens(no_documents, split_lines()).isEmpty()


@pytest.mark.parametrize(
    ("length", "largest"), [(1, 0), (511, 1), (512, 5), (30_000, 2), (3000, 2**32 - 1)]
)
def test_wavelet_matrix_queries_match_source_array(length, largest):
    values = np.random.default_rng(length).integers(0, largest + 1, length)
    matrix = WaveletMatrix.of(values)
    np.testing.assert_equal(matrix.values(), values)
    np.testing.assert_equal(matrix.access(np.arange(length)), values)
    for value in (0, int(values[-1]), largest + 1, -1):
        assert matrix.count(value) == (values == value).sum()
        np.testing.assert_equal(
            matrix.occurrences(value), np.flatnonzero(values == value)
        )


def test_shards_support_range_count_and_occurrence_queries(spark, tokenizer, tmp_path):
    rows = [(doc_id * 37 % 101, generate_text(doc_id, doc_id)) for doc_id in range(100)]
    write_token_shards(
        documents(spark, rows), str(tmp_path), end_id=50256, tokens_per_shard=1000
    )
    shards = TokenShards(spark, str(tmp_path))
    token_stream = [
        (doc_id, *token)
        for doc_id, text in sorted(rows)
        for token in enumerate([*encode_token_ids(tokenizer, text), 50256])
    ]
    period_id = tokenizer.token_to_id(".")
    period_occurrences = [
        (position, doc_id, offset)
        for position, (doc_id, offset, token) in enumerate(token_stream)
        if token == period_id
    ]

    assert (
        len(list(Path(tmp_path, "shards").glob("*.parquet")))
        > len(token_stream) // 1000
    )
    assert sorted(shards.tokens(950, 3100).collect()) == [
        (i, token_stream[i][2]) for i in range(950, 3100)
    ]
    assert dict(shards.counts([period_id, 50256, 99_999]).collect()) == {
        period_id: len(period_occurrences),
        50256: 100,
        99_999: 0,
    }
    assert sorted(shards.occurrences(period_id).collect()) == period_occurrences


def test_write_partition_count_scales_with_input_size(spark, sample_dir, odd_documents):
    docs_df = read_table(spark, sample_dir, "documents")
    num_partitions = part_count(docs_df, bytes_per_part=1000)
    assert num_partitions > 10 * get_shuffle_partitions(spark)
    assert (
        part_count(
            docs_df.join(docs_df.select("doc_id"), "doc_id"), bytes_per_part=1000
        )
        <= 2 * num_partitions + 1
    )
    assert part_count(odd_documents) <= max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )


def test_shard_round_trip_for_edge_case_rows(
    odd_documents, no_documents, tokenizer, tmp_path
):
    actual = (
        write_token_shards(odd_documents, str(tmp_path / "odd"), tokens_per_shard=300)
        .documents()
        .collect()
    )
    expected = [
        (doc_id, [*encode_token_ids(tokenizer, text), 0])
        for doc_id, text, _ in EDGE_CASE_ROWS
        if doc_id is not None
    ]
    starts = accumulate((len(ids) for _, ids in expected), initial=0)
    assert sorted(actual) == [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(expected, starts, strict=False)
    ]
    assert (
        write_token_shards(no_documents, str(tmp_path / "empty")).documents().isEmpty()
    )


def test_sample_table(spark, sample_dir, tokenizer):
    rows = sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    start, expected = 0, []
    for doc_id, text in rows:
        ids = np.array([*encode_token_ids(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_shard_checksums(spark, sample_dir).collect()) == expected
    counts = (
        sentence_token_counts(spark, sample_dir)
        .select("doc_id", "sections.n_tokens")
        .collect()
    )
    assert sorted(
        (doc_id, sum(section_counts) + 1) for doc_id, section_counts in counts
    ) == [(row[0], row[2]) for row in expected]
