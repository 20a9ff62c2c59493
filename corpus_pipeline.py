"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema, including
any extra columns. ``sf_dir`` is the source directory, which also contains the benchmark table. Texts are never
truncated, and empty input produces empty output.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.jaccard_join import drop_near_duplicates
from panelcast.llm.jobs import VOCABULARY
from panelcast.llm.language_id import LanguageIdentifier, filter_by_language
from panelcast.llm.line_dedup import remove_boilerplate
from panelcast.llm.packing import pack_documents, explode_pieces
from panelcast.llm.tables import read_table, materialize_result
from panelcast.llm.tokenization import tokenizer_path


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Fit a language identifier on the labelled documents and keep those in a known language.

    If ``languages`` is given, only those languages are kept. Texts that are null or contain no letters are dropped.
    Duplicate rows are kept or dropped together. Rows with a null label are only excluded from training.
    """
    return filter_by_language(docs, LanguageIdentifier.fit(docs), languages)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat across many documents from the same source, and recompute ``n_chars``.

    No rows are dropped, and null texts stay null. Duplicates count as one document, and null sources as one source.
    """
    cleaned = remove_boilerplate(
        docs.select(struct("*").alias("document"), "source", "text")
    )
    updated = (
        col("document")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return cleaned.select(updated.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Identical rows are reduced to one. Null ids sort last. Null and empty texts never match another document.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens.

    Returns one row per document piece, with its ids and position. A null or empty text is encoded as a single
    end-of-text token. Duplicate rows are packed once per occurrence.
    """
    return materialize_result(
        lambda: explode_pieces(pack_documents(docs, tokenizer_path(VOCABULARY))),
        "pieces",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized to the shared directory. Only the final output is retained.
    """
    *cleaning_stages, (last_name, last_stage) = STAGES

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in cleaning_stages:
            docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
        return last_stage(spark, docs, sf_dir)

    return materialize_result(run_stages, last_name)
