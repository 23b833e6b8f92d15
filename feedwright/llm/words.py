"""Tokenize a batch of texts into words without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import xxhash

from feedwright.llm.arrays import to_binary_array, lengths_to_offsets, to_utf8_buffer

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as UTF-8 with A-Z lowercased, and the word count of each text. Separators must be ASCII."""
    data, offsets = to_utf8_buffer(texts)
    lowercased = data.tobytes().lower()
    in_word = np.frombuffer(
        lowercased.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = to_binary_array(
        lowercased.translate(None, separators), lengths_to_offsets(ends - starts + 1)
    )
    return words, np.diff(np.searchsorted(starts, offsets))


def hash_distinct_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words, and each input word's index into those hashes."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)),
        encoded.indices.to_numpy(),
    )
