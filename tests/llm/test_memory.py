"""What a Python worker holds depends on the size of a step and a shard, not on that of its partition."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from feedwright.llm import decontamination, simhash, token_shards
from feedwright.llm.arrays import iter_bounded_slices, byte_lengths, small_batches
from feedwright.llm.encoding import DEFAULT_TOKENIZER

MEGABYTE = 1 << 20
# Made-up text of 2 KB.
TEXT = "the quick brown fox " * 100


@pytest.fixture(scope="module")
def definition(tokenizer_dir) -> str:
    return (tokenizer_dir / DEFAULT_TOKENIZER).read_text(encoding="utf-8")


@pytest.mark.parametrize(
    "operator",
    [decontamination, simhash, token_shards],
    ids=lambda module: module.__name__,
)
def test_texts_reach_python_a_megabyte_at_a_time(
    spark, target_dir, monkeypatch, operator
):
    def checked(batches):
        for batch in batches:
            if (size := byte_lengths(batch["text"]).sum()) > MEGABYTE:
                raise ValueError(f"A batch holds {size} bytes of text.")
            yield from small_batches([batch])

    monkeypatch.setattr(operator, "small_batches", checked)
    texts = spark.range(0, 2000, 1, 1).selectExpr("id AS doc_id", f"'{TEXT}' AS text")
    if operator is decontamination:
        rows = decontamination.Contamination(
            texts, spark.sql("SELECT 1 AS item_id, 'owl' AS text")
        ).per_document()
    elif operator is simhash:
        rows = simhash.simhash_groups(texts)
    else:
        monkeypatch.setattr(token_shards, "part_count", lambda documents: 1)
        rows = token_shards.write_token_shards(texts, target_dir).documents()
    assert rows.count() == 2000


def test_full_shards_are_written_in_little_memory(definition):
    batch = pa.record_batch({"doc_id": np.arange(22_000), "text": [TEXT] * 22_000})
    tracemalloc.start()
    try:
        tokens = [
            row["n_tokens"][0].as_py()
            for row in token_shards.build_shard_batches([batch], definition, 0, 1 << 22)
        ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(tokens) > 2 and peak < 64 * MEGABYTE


@pytest.mark.parametrize("limit", [1, 40, 10_000])
def test_shards_are_as_full_as_whole_documents_allow_across_batches(
    definition, tokenizer, limit
):
    texts = [TEXT[:length] for length in np.random.default_rng(0).integers(0, 300, 50)]
    lengths = np.array(
        [len(tokenizer.encode(text, add_special_tokens=False)) + 1 for text in texts]
    )
    batches = pa.table({"doc_id": np.arange(50), "text": texts}).to_batches(
        max_chunksize=7
    )
    written = [
        row["doc_lengths"][0].as_py()
        for row in token_shards.build_shard_batches(batches, definition, 0, limit)
    ]
    assert written == [
        lengths[rows].tolist() for rows in iter_bounded_slices(lengths, limit)
    ]
