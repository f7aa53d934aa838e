"""Small synthetic corpora and shared test helpers."""

from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns, or need special handling in SQL.
CONFLICTING_COLUMN_NAMES = (
    "node parent place text_hash leader key data spans ids row word words block slot draw distribution copy rate "
    "host paths count kept score n_words component_id fingerprint n_links start result a.b _lookup_source _lookup_host"
).split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "th er an in on re ed nd ha at en es ou ea ti",
) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, very long text, Unicode, extreme IDs, a duplicate row and a duplicate ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "word"),
        (9005, generate_text(9005, 60_000)),
        (9006, "ÉTÉ İstanbul ΟΔΟΣ, é. क़. 漢字。 😀 x y\x1cz\x85 \x00 it's"),
        (9007, generate_text(9007, 120)),
        (9007, generate_text(9007, 120)),
        (9008, generate_text(9008, 120)),
        (9008, generate_text(9009, 120)),
        (None, generate_text(9010, 120)),
        (None, None),
        (-(2**63), generate_text(9011, 70)),
        (2**63 - 1, generate_text(9012, 70)),
    ]


def make_df(spark, rows, **column_types):
    """Create a DataFrame with three partitions. The schema defaults to ``(doc_id, text)``."""
    schema = pa.schema(column_types or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(rows):
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of tuples to a multiset of rows."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def brute_force_components(num_nodes: int, has_edge) -> list[set[int]]:
    """Return the connected component of each node, computed by checking all pairs."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components


def min_non_null(ids):
    return min((value for value in ids if value is not None), default=None)


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
