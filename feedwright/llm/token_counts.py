"""Count tokens per section or field using the tokenizer's offset mapping.

Tokens can cross section boundaries, so encoding sections separately gives counts that do not sum to the model's
input length. Instead, each document is encoded once in full and the tokens' character spans are interval-joined with
the sections. A token that crosses a boundary is assigned to exactly one section by one of these rules:

``largest``  the section with the largest character overlap; ties go to the earliest
``first``    the section containing its first character
``last``     the section containing its last character
"""

from collections.abc import Iterator, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.arrays import (
    to_list_array,
    concat_index_ranges,
    lengths_to_offsets,
    lengths_to_parent_indices,
    small_batches,
)
from feedwright.llm.encoding import Encoder, create_encoder, broadcast_tokenizer

AttributionRule = Literal["largest", "first", "last"]

TOKEN_COUNTS_SCHEMA = """doc_id bigint, n_chars bigint, n_tokens bigint, n_crossing bigint,
    sections array<struct<start bigint, `end` bigint, n_tokens bigint, n_crossing bigint>>"""
# Spans need several 64-bit integers per token, so batches are smaller here than in other modules.
TEXT_BYTES_PER_BATCH = 2 << 20


def split_lines(text: Column | str = "text") -> Column:
    """Split the text into sections after each newline."""
    return F.split(text, r"(?s)(?<=\n)(?=.)")


def split_sentences(text: Column | str = "text") -> Column:
    """Split the text into sections after each newline and after each space that follows ``.``, ``!`` or ``?``."""
    return F.split(text, r"(?s)(?<=\n|[.!?] )(?=.)")


def count_section_tokens(
    documents: DataFrame,
    sections: Column,
    rule: AttributionRule = "largest",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_chars``, ``n_tokens``, ``n_crossing`` and per-section counts for each row.

    ``sections`` is an array of strings that concatenate to the full document. Each output section has ``start`` and
    exclusive ``end`` offsets in code points, ``n_tokens``, and ``n_crossing``, the number of those tokens that cross
    a boundary. Section token counts sum to the document total.

    A null array yields no sections and no tokens. A null or empty section keeps its position and has zero tokens.
    Rows with a null id are dropped, duplicate rows are counted separately, and empty input yields no rows.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(
            f"The rule must be one of {', '.join(get_args(AttributionRule))}."
        )
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in small_batches(
            map(_with_concatenated_text, batches), TEXT_BYTES_PER_BATCH
        ):
            encoder = encoder or create_encoder(tokenizer_broadcast.value)
            yield _count_batch_tokens(batch, encoder, rule)

    non_null_sections = F.coalesce(
        F.transform(sections, lambda section: F.coalesce(section, F.lit(""))), F.array()
    )
    sections_df = documents.select(
        F.col("doc_id").cast("bigint"), non_null_sections.alias("sections")
    )
    return sections_df.filter("doc_id IS NOT NULL").mapInArrow(
        count_partition, TOKEN_COUNTS_SCHEMA
    )


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AttributionRule = "largest",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Join ``fields`` with the separator and return ``doc_id``, ``n_tokens`` and a ``field_tokens`` map per row.

    Null fields are treated as empty, and each separator is attributed to the preceding field.
    """
    suffixes = [separator] * (len(fields) - 1) + [""]
    sections = (
        F.concat_ws("", F.col(field), F.lit(suffix))
        for field, suffix in zip(fields, suffixes, strict=True)
    )
    counts_df = count_section_tokens(records, F.array(*sections), rule, tokenizer_path)
    field_tokens = F.map_from_arrays(F.lit(list(fields)), F.col("sections.n_tokens"))
    return counts_df.select("doc_id", "n_tokens", field_tokens.alias("field_tokens"))


def _with_concatenated_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column(
        "text", pc.binary_join(batch["sections"].cast(pa.list_(pa.string())), "")
    )


def _count_batch_tokens(
    batch: pa.RecordBatch, encoder: Encoder, rule: AttributionRule
) -> pa.RecordBatch:
    """Count tokens for one batch, using batch-wide offsets so that a single sorted join covers all texts."""
    section_counts = batch["sections"].value_lengths().to_numpy()
    section_offsets = lengths_to_offsets(
        pc.utf8_length(batch["sections"].flatten()).to_numpy()
    )
    text_offsets = section_offsets[lengths_to_offsets(section_counts)]
    starts, ends, token_counts = encoder.spans(batch["text"])
    token_bases = np.repeat(text_offsets[:-1], token_counts)
    # Map a zero-width token to the next character, or to the last character if it is at the end of its text.
    starts = np.minimum(
        starts + token_bases, np.repeat(text_offsets[1:], token_counts) - 1
    )
    section_indices, crossing = assign_spans_to_sections(
        starts, np.maximum(ends + token_bases, starts + 1), section_offsets, rule
    )

    section_bases = np.repeat(text_offsets[:-1], section_counts)
    section_stats = {
        "start": section_offsets[:-1] - section_bases,
        "end": section_offsets[1:] - section_bases,
        "n_tokens": np.bincount(section_indices, minlength=len(section_offsets) - 1),
        "n_crossing": np.bincount(
            section_indices[crossing], minlength=len(section_offsets) - 1
        ),
    }
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_chars": np.diff(text_offsets),
            "n_tokens": token_counts,
            "n_crossing": np.diff(
                lengths_to_offsets(section_stats["n_crossing"])[
                    lengths_to_offsets(section_counts)
                ]
            ),
            "sections": to_list_array(
                pa.record_batch(section_stats).to_struct_array(), section_counts
            ),
        }
    )


def assign_spans_to_sections(
    starts: np.ndarray,
    ends: np.ndarray,
    section_offsets: np.ndarray,
    rule: AttributionRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's section index and the indices of spans that cross a boundary. Spans must be non-empty."""
    first = np.searchsorted(section_offsets, starts, "right") - 1
    last = np.searchsorted(section_offsets, ends, "left") - 1
    crossing = np.flatnonzero(first < last)
    if rule == "largest":
        sections_per_span = (last - first + 1)[crossing]
        span = crossing[lengths_to_parent_indices(sections_per_span)]
        section = concat_index_ranges(first[crossing], sections_per_span)
        overlap = np.minimum(ends[span], section_offsets[section + 1]) - np.maximum(
            starts[span], section_offsets[section]
        )
        first[crossing] = section[np.lexsort((section, -overlap, span))][
            lengths_to_offsets(sections_per_span)[:-1]
        ]
    return (last if rule == "last" else first), crossing
