"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "size",
        "draw",
        "copies",
        "source_key",
        "target",
        "weight",
        "fingerprint",
        "component_id",
        "node",
    ),
    *(
        "score",
        "learned",
        "spans",
        "start",
        "end",
        "sections",
        "part",
        "host",
        "path",
        "rule",
        "col",
    ),
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ren",
        "mo",
        "li",
        "sé",
        "ko",
        "und",
        "pa",
        "vi",
        "or",
        "ne",
        "shu",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase the ASCII letters in ``text`` and return all matches of ``pattern``."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


# (doc_id, text, source)
EDGE_CASE_ROWS = [
    (-3, None, "web"),
    (1, "", None),
    (2, " \t\r\n\x0b\x0c", "web"),
    (3, "One", ""),
    (
        4,
        "Ünï\u00a0CODE \U0001f600 漢字\u2028x\x00y it's  <|endoftext|>\n\n\u3000 z ",
        "ünï",
    ),
    (5, generate_text(5, 60), "web"),
    (5, generate_text(5, 60), "web"),
    (6, generate_text(5, 60), None),
    (None, generate_text(6, 30), "web"),
    (7, "same " * 400, "books"),
    (2**40, generate_text(8, 40_000), "books"),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
