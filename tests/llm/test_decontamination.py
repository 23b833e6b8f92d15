"""Test that winnowing flags exactly the same words as a brute-force n-gram search."""

import random

import pytest

from feedwright.llm.decontamination import Contamination
from feedwright.llm.expected import BENCHMARK_CONTAMINATION_SQL
from feedwright.llm.queries import benchmark_contamination
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    extract_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(2)


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = extract_words(text, WORD_PATTERN) if item_id is not None else []
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(
                str(item_id)
            )
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text, *_ in rows:
        words = extract_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    return sorted(result for result in results if result[0] is not None)


@pytest.mark.parametrize(
    ("gram_words", "filter_bits"), [(7, 1 << 20), (3, 64), (10, 1 << 20)]
)
def test_handles_ties_and_partial_matches_in_two_word_vocabulary(
    spark, gram_words, filter_bits
):
    rng = random.Random(gram_words)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "B"], k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    items = [
        (item_id, "-".join(rng.choices("ab", k=length)))
        for item_id, length in enumerate([6, 8, 9, 10, 11, 14] * 2)
    ]
    contamination = Contamination(
        documents(spark, rows),
        benchmark(spark, items),
        gram_words=gram_words,
        filter_bits=filter_bits,
    )
    assert sorted(contamination.per_document().collect()) == brute_force_contamination(
        rows, items
    )


def test_flags_ten_word_overlap_but_not_nine(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(words[3:12]),
        " ".join(["x", *words[3:13], "x", *words[5:]]),
        " ".join(words[:5]),
        " ".join(words[5:10]),
    ]
    contamination = Contamination(
        documents(spark, list(enumerate(texts)), 1),
        benchmark(spark, [(9, " ".join(words))]),
    )
    assert sorted(contamination.spans().collect()) == [(1, 9, 1, 11), (1, 9, 12, 37)]
    assert sorted(row.doc_id for row in contamination.clean_documents().collect()) == [
        0,
        2,
        3,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_detects_passage_shared_by_most_documents(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 20)
            + (f" {generate_text(-1, 15)}" if doc_id % 5 else ""),
        )
        for doc_id in range(2, 300)
    ]
    items = [(1, generate_text(-1, 15))]
    contamination = Contamination(documents(spark, rows), benchmark(spark, items))
    assert sorted(contamination.per_document().collect()) == brute_force_contamination(
        rows, items
    )


def test_handles_edge_case_rows(spark, odd_documents):
    items = [
        (1, None),
        (2, "?!"),
        (10, "ONE"),
        (9, "one"),
        (3, "same " * 12),
        (3, "same " * 12),
        (None, "z"),
        (4, generate_text(5, 20)),
    ]
    contamination = Contamination(
        odd_documents, with_conflicting_columns(benchmark(spark, items))
    )
    expected = brute_force_contamination(EDGE_CASE_ROWS, items)
    assert sorted(contamination.per_document().collect()) == expected
    assert contamination.clean_documents().dtypes == odd_documents.dtypes
    assert sorted(row.doc_id for row in contamination.clean_documents().collect()) == [
        row[0] for row in expected if not row[2]
    ]


def test_handles_empty_inputs(spark, no_documents):
    assert (
        Contamination(no_documents, benchmark(spark, [(1, "a")]))
        .per_document()
        .isEmpty()
    )
    assert Contamination(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    ).per_document().collect() == [(1, 1, 0, [])]


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        benchmark_contamination(spark, sample_dir),
        BENCHMARK_CONTAMINATION_SQL,
        sample_dir,
    )
