"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key text_key label node kept component_id score size draw rate source_key copies "
    "length prefix survives lines removed found matches token_ids held_out _lane _word a.b"
).split()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows, adding conflicting columns."""
    rows = [(*row, None)[:3] for row in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return docs.repartition(partitions).cache().select("*", *extra_columns)


def read_stored_rows(tables: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{tables}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def collect_multiset(result: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, result.select(*columns).collect()))


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmn", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
