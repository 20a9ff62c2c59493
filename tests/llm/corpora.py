"""Helpers for building small test corpora. All text here is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "document",
        "item",
        "site",
        "lines",
        "kept",
        "count",
        "cut",
        "windows",
        "measures",
        "pool",
        "a.b`c",
    ),
    *(
        "masked",
        "key",
        "vector",
        "part",
        "n",
        "root",
        "length",
        "group",
        "copy",
        "_salt",
    ),
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words that are very unlikely to overlap with those from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwéß語", k=rng.randint(4, 19)))
        for _ in range(n_words)
    )


def with_words_replaced(text: str, seed: int, count: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), count):
        words[pos] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: dict | list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, p)) for p in pairs], schema)
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == "extra" for row in rows for name in CLASHING_NAMES)


def read_sample_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def read_sample_texts(source: str) -> dict:
    return {row["doc_id"]: row["text"] for row in read_sample_rows(source, "documents")}


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row[1:] if len(columns) > 1 else row[1] for row in rows}
