"""Document-level statistics that distinguish prose from low-quality text in any language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedwright.llm.arrays import (
    byte_lengths,
    lengths_to_parent_indices,
    run_lengths,
    to_utf8_buffer,
)
from feedwright.llm.words import WHITESPACE, split_words

# Characters are classified by their first UTF-8 byte. ASCII characters not listed here count as symbols.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITESPACE,
    "stops": b".,;:",
    "exclamations": b"!?",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
STATISTICS = (
    *("log_characters", *CHARACTER_CLASSES, "symbols"),
    *(
        "log_word_length",
        "log_longest_word",
        "repeated_words",
        "commonest_word",
        "stutters",
        "repeated_word_pairs",
    ),
    *(
        "log_line_length",
        "repeated_lines",
        "finished_lines",
        "ellipsis_lines",
        "bullet_lines",
    ),
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Non-log values are ratios; null or empty texts yield all zeros."""
    stats = (
        _character_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )
    return np.column_stack([stats[name] for name in STATISTICS])


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    classes = [CONTINUATION_BYTES, *CHARACTER_CLASSES.values()]
    byte_to_class = np.full(256, len(classes), np.uint8)
    for class_id, class_bytes in enumerate(classes):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = to_utf8_buffer(texts)
    num_classes = len(classes) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    bin_indices += np.frombuffer(
        data.tobytes().translate(byte_to_class.tobytes()), np.uint8
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )[:, 1:]
    char_counts = counts.sum(axis=1)
    ratios = zip(
        [*CHARACTER_CLASSES, "symbols"],
        counts.T / np.maximum(char_counts, 1),
        strict=True,
    )
    return {"log_characters": np.log1p(char_counts), **dict(ratios)}


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, counts = split_words(texts)
    text_indices = lengths_to_parent_indices(counts)
    codes = _dictionary_encode(words)
    lengths = byte_lengths(words)
    same_text = text_indices[1:] == text_indices[:-1]
    left = codes[:-1][same_text]
    right = codes[1:][same_text]
    bigram_text_indices = text_indices[1:][same_text]
    repeats, max_frequency = _count_repeats(text_indices, codes, len(texts))
    bigram_repeats, _ = _count_repeats(
        bigram_text_indices,
        _dictionary_encode(pa.array(left << 32 | right)),
        len(texts),
    )
    total = np.maximum(counts, 1)
    return {
        "log_word_length": np.log1p(
            np.bincount(text_indices, lengths, len(texts)) / total
        ),
        "log_longest_word": np.log1p(_max_per_text(text_indices, lengths, len(texts))),
        "repeated_words": repeats / total,
        "commonest_word": max_frequency / total,
        "stutters": np.bincount(bigram_text_indices, left == right, len(texts)) / total,
        "repeated_word_pairs": bigram_repeats / total,
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, counts = split_words(texts, b"\r\n")
    text_indices = lengths_to_parent_indices(counts)
    total = np.maximum(counts, 1)

    def match_ratio(fragments: pa.Array, pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(fragments, pattern).to_numpy(
            zero_copy_only=False
        )
        return np.bincount(text_indices, matches, len(texts)) / total

    prefixes = pc.binary_slice(lines, 0, 2)
    suffixes = pc.binary_slice(lines, -3, 1 << 31)
    return {
        "log_line_length": np.log1p(
            np.bincount(text_indices, byte_lengths(lines), len(texts)) / total
        ),
        "repeated_lines": _count_repeats(
            text_indices, _dictionary_encode(lines), len(texts)
        )[0]
        / total,
        "finished_lines": match_ratio(suffixes, r'[.!?"]$'),
        "ellipsis_lines": match_ratio(suffixes, r"\.\.\."),
        "bullet_lines": match_ratio(prefixes, "[-*+] "),
    }


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeats(
    text_indices: np.ndarray, codes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate codes and the frequency of its most common code."""
    keys = np.sort(text_indices << 32 | codes)
    frequencies = run_lengths(keys)
    run_text_indices = keys[np.cumsum(frequencies) - 1] >> 32
    return np.bincount(run_text_indices, frequencies - 1, num_texts), _max_per_text(
        run_text_indices, frequencies, num_texts
    )


def _max_per_text(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> np.ndarray:
    max_values = np.zeros(num_texts, np.int64)
    np.maximum.at(max_values, text_indices, values)
    return max_values
