"""Helpers for small test corpora. All texts, languages and insults are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashtide.definitions import render_definition
from tests.compare import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ri mo tu sen la vi no pa shi".split(),
    "bb": "gör zug ächt brü wel pf ung st eck om".split(),
    "cc": "да ро ми ст ко ве ну ли жа пы".split(),
}
INSULTS = ("blorgface", "snarkhead", "grumbleguts", "dweezil")


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def generate_text(seed: object, words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(words)
    )
    return " ".join(
        token + "." * (position % 12 == 11) for position, token in enumerate(tokens)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum id in its connected component by checking all pairs."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if is_linked(left, right):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            for node in (merged := components[left] | components[right]):
                components[node] = merged
    component_ids = (
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    )
    return list(zip(degrees, component_ids))


def assert_job_matches_reference(
    spark: SparkSession, job: Callable, table_names: str, data_dir: str
) -> None:
    """Assert that a job's output matches the SQL definition of the same name. ``table_names`` is space-separated."""
    connection = duckdb.connect()
    for table in table_names.split():
        connection.register(
            table, spark.read.parquet(f"{data_dir}/{table}.parquet").toArrow()
        )
    result_df = job(spark, data_dir)
    expected = connection.sql(render_definition(job.__name__))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
