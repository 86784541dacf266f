"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiflow.session import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc_key",
        "_doc_key",
        "_fields",
        "_lines",
        "_plan",
        "item",
        "key",
        "count",
        "root",
        "words",
    ),
    *(
        "size",
        "SCORE",
        "n_tokens",
        "n_shingles",
        "n_dropped",
        "containment",
        "toxic",
        "a.b",
    ),
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a documents table from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        (doc_id, text, None, (*source, "web")[0], len(text or ""))
        for doc_id, text, *source in rows
    ]
    return create_local_dataframe(spark, records, DOCUMENTS_SCHEMA).repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def random_text(seed: Hashable, n_words: int) -> str:
    """Generate seeded random words that are unlikely to overlap with those of other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("bcdfghjkmnpqrvwxz", k=6)) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: Hashable) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(tokens)), n_edits):
        tokens[index] = random_text((seed, index), 1)
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingle_set(tokens: Sequence, width: int) -> set[tuple]:
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def similarity_components(sets: Mapping, threshold_pct: int) -> dict:
    """Run `reference_components` on all pairs whose Jaccard similarity meets the threshold."""
    pairs = combinations(sets, 2)
    return reference_components(
        sets, (p for p in pairs if is_similar(*map(sets.get, p), threshold_pct))
    )


def sorted_rows(rows: Iterable) -> list[tuple]:
    """Sort rows in a null-safe order so they can be compared as a multiset."""
    return sorted(map(tuple, rows), key=repr)
