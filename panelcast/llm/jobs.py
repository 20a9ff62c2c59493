"""Corpus jobs. Each applies one operator with its default parameters to a full table in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from panelcast.llm import sharding
from panelcast.llm.chat_formatting import format_conversations
from panelcast.llm.decontamination import contamination_report
from panelcast.llm.html_extraction import MainTextExtractor
from panelcast.llm.jaccard_join import similarity_components
from panelcast.llm.language_id import LanguageIdentifier
from panelcast.llm.line_dedup import remove_boilerplate
from panelcast.llm.merkle import with_fingerprints
from panelcast.llm.packing import pack_documents, explode_pieces
from panelcast.llm.pii import THRESHOLD, PiiDetector
from panelcast.llm.pii_candidates import KINDS
from panelcast.llm.spelling import find_spelling_variants, extract_words
from panelcast.llm.substring_dedup import remove_duplicate_substrings
from panelcast.llm.tables import read_table, stored
from panelcast.llm.tokenization import tokenizer_path
from panelcast.llm.whitening import Whitener
from panelcast.sources.tables import table_path
from panelcast.workspace import resolve_output_path

VOCABULARY = "byte_bpe_50k.json"


def shard_assignments(
    spark: SparkSession, source: str, output: str | None = None, shards: int = 40
) -> DataFrame:
    """Assign documents to shards of roughly equal size in bytes.

    The slot map is saved under ``output``. Rerunning with the same ``output`` rebalances the existing map and saves
    it as a new version. ``slot`` is a document's position within its shard.
    """
    records = sharding.to_shard_records(read_table(spark, source, "documents"))
    checksum = crc32(coalesce("text", lit("")))
    records = stored(
        records.select("doc_id", "size", "group_key", checksum.alias("text_crc32")),
        "records",
    )
    slot_maps_path = table_path(resolve_output_path(spark, output), "slot_maps")
    previous_map = sharding.load_slot_map(spark, slot_maps_path)
    slot_map = (
        sharding.rebalance(records, previous_map, shards)
        if previous_map
        else sharding.plan_slots(records, shards)
    )
    sharding.save_slot_map(spark, slot_map, slot_maps_path)
    return sharding.assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's Merkle tree and root hash."""
    return with_fingerprints(read_table(spark, source, "documents")).select(
        "doc_id", "fingerprint", "tree"
    )


def boilerplate_free_texts(spark: SparkSession, source: str) -> DataFrame:
    """Remove boilerplate lines that appear in many documents from the same source."""
    cleaned_df = remove_boilerplate(read_table(spark, source, "documents"))
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def packed_pieces(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens and return the location of each document piece."""
    sequences = pack_documents(
        read_table(spark, source, "documents"), vocabulary or tokenizer_path(VOCABULARY)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def repeat_free_texts(spark: SparkSession, source: str) -> DataFrame:
    """Remove paragraphs and passages of over 50 words that already appear in an earlier document."""
    cleaned_df = remove_duplicate_substrings(read_table(spark, source, "documents"))
    has_repeats = (col("n_removed_words") > 0).alias("has_repeats")
    count_cols = ("n_removed_words", "n_paragraph_words", "n_passage_words")
    return cleaned_df.select(
        "doc_id", has_repeats, *count_cols, "removed_spans", "text"
    )


def benchmark_contamination(
    spark: SparkSession, source: str, slop: int = 0
) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram match with a benchmark item."""
    documents = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    return contamination_report(documents, benchmark, slop=slop).drop("item_ids")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return similarity_components(read_table(spark, source, "documents"))


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    identifier = LanguageIdentifier.fit(documents.filter(~col("held_out")))
    predictions_df = identifier.transform(documents)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = MainTextExtractor.from_examples(spark).transform(
        read_table(spark, source, "pages")
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Apply the minimum-cost role repair to each conversation and render it as ChatML."""
    return format_conversations(read_table(spark, source, "conversations"))


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, without including the matched text.

    The per-kind counts and ``base_sha256`` cover only strict spans, which do not depend on the classifier. ``spans``
    and ``n_spans`` also include the spans that the classifier adds.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    spans_df = PiiDetector.from_examples(spark).find(
        read_table(spark, source, "documents")
    )
    strict_spans = F.filter("pii_spans", lambda span: span.strict)
    return spans_df.select(
        "doc_id",
        *map(count_strict_spans, KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
        size("pii_spans").cast("bigint").alias("n_spans"),
    )


def redacted_texts(
    spark: SparkSession,
    source: str,
    detector: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace the PII in each document with a placeholder for its kind. ``detector`` is the path to a saved model."""
    model = (
        PiiDetector.load(spark, detector)
        if detector
        else PiiDetector.from_examples(spark)
    )
    return model.redact(read_table(spark, source, "documents"), threshold).select(
        "doc_id", "text", "pii_spans"
    )


def whitened_embeddings(
    spark: SparkSession, source: str, components: int | None = None
) -> DataFrame:
    """Project each embedding onto the top principal components and scale to unit variance."""
    embeddings = read_table(spark, source, "embeddings")
    return (
        Whitener.fit(embeddings, components)
        .transform(embeddings)
        .select("vec_id", "whitened")
    )


def spelling_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each word in the documents to a much more frequent word at edit distance 1."""
    return find_spelling_variants(extract_words(read_table(spark, source, "documents")))
