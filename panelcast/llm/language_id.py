"""Language identification by lowest character-model cross-entropy, with rejection of unknown languages.

A text is rejected if its cross-entropy under the best model is well above the baseline for that language, adjusted
for text length. Baselines are estimated by cross-validation, so every labelled text is used and rejection behaves the
same with fifty texts as with thousands. No training examples of unknown languages are needed.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    expr,
    get,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from panelcast.functions.text import array_literal
from panelcast.llm.arrays import split_text_batches
from panelcast.llm.kneser_ney import (
    CHARACTERS_AT_ONCE,
    CharacterModel,
    EncodedTexts,
    count_ngrams,
    cross_entropies,
    fit_models,
)
from panelcast.llm.tables import document_key, unique_column_name, stored
from panelcast.operators.lookup import Lookup
from panelcast.workspace import temporary_tables

UNDETERMINED = "und"
ORDER = 4
MAX_TEXTS_PER_LANGUAGE = 2000
# Target fraction of held-out texts in the trained languages that the rejection threshold accepts.
COVERAGE = 0.995

_NUM_FOLDS = 3
# Safety factor on the coverage quantile, because a small sample gives a poor estimate of a long tail.
_LIMIT_MARGIN = 1.25
# Beyond roughly this many characters, variance within a language comes more from topic than from sampling noise.
_SATURATION_LENGTH = 1000
# Controls how quickly the score decays from 1 for a typical text to 1/2 at the rejection threshold.
_STEEPNESS = 6


def _entropy_scale(n_symbols: Column) -> Column:
    """Return the expected deviation from the baseline cross-entropy at this text length, up to a constant factor."""
    return sqrt(try_divide(lit(1), n_symbols) + 1 / _SATURATION_LENGTH)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and baseline cross-entropies (``usual``), with a rejection threshold (``limit``)."""

    order: int
    models: Mapping[str, CharacterModel]
    usual: Mapping[str, float]
    limit: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        order: int = ORDER,
        max_texts: int = MAX_TEXTS_PER_LANGUAGE,
        coverage: float = COVERAGE,
    ) -> "LanguageIdentifier":
        """Train on the full ``text`` of at most ``max_texts`` rows per ``lang``, sampled by hash.

        Texts are deduplicated, and rows with a null in either column are ignored. N-grams are not pruned.
        A language with only one text cannot be cross-validated, so texts predicted as it are never rejected.
        """
        with temporary_tables():
            texts = stored(
                _sample_training_texts(labelled_df, max_texts), "labelled-texts"
            )
            counts = count_ngrams(texts, ["lang", "fold"], order)
            # Each model is named after its held-out fold. The extra fold index holds out nothing and gives the final model.
            counts = counts.withColumn(
                "unseen", explode(lit(list(range(_NUM_FOLDS + 1))))
            ).where("unseen != fold")
            counts = counts.groupBy(_model_name("unseen").alias("lang"), "gram").agg(
                F.sum("count").alias("count")
            )
            fitted = fit_models(stored(counts, "ngram-counts"), order)
            fold_models = {
                name: model
                for name, model in fitted.items()
                if not name.startswith(f"{_NUM_FOLDS}:")
            }
            models = {
                name.partition(":")[2]: model
                for name, model in fitted.items()
                if name not in fold_models
            }
            return cls(order, models, *_calibrate(texts, fold_models, order, coverage))

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``cross_entropy``, ``score`` and ``rejected``, computed only from each row's full text.

        ``lang_pred`` is the closest language even if the text is rejected; ties are broken alphabetically.
        ``score`` is that language's probability among the trained languages, multiplied by a factor that decays
        from 1 for a typical text to 1/2 at the rejection threshold, and towards 0 beyond it.

        A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. If no languages were
        trained, all other texts are also labelled ``und`` but are not rejected.
        """
        scores_col = unique_column_name(documents, "measures")
        scored_df = documents.withColumn(
            scores_col,
            _score_text(documents.sparkSession, list(self.models.values()), self.order),
        )
        n_symbols = col(scores_col)["n_symbols"]
        entropies = when(n_symbols > 0, col(scores_col)["entropies"])
        min_entropy = array_min(entropies)
        best_index = array_position(entropies, min_entropy).cast("int") - 1

        baseline = get(
            expr(array_literal(map(self.usual.get, self.models))), best_index
        )
        excess_ratio = (min_entropy - baseline) / _entropy_scale(n_symbols) / self.limit
        rejection_odds = coalesce(exp(_STEEPNESS * (excess_ratio - 1)), lit(0.0))
        normalizer = aggregate(
            entropies,
            lit(0.0),
            lambda acc, bits: acc + F.pow(2.0, (min_entropy - bits) * n_symbols),
        )
        output_columns = {
            "lang_pred": coalesce(
                get(expr(array_literal(self.models, "string")), best_index),
                lit(UNDETERMINED),
            ),
            "cross_entropy": min_entropy,
            "score": coalesce(
                try_divide(lit(1), normalizer * (1 + rejection_odds)), lit(0.0)
            ),
            "rejected": (n_symbols == 0) | (rejection_odds > 1),
        }
        return scored_df.withColumns(output_columns).drop(scores_col)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the identifier to a new Parquet table with one row per language."""
        columns = {"lang": pa.array(list(self.models), pa.string())}
        for name in (field.name for field in fields(CharacterModel)):
            columns[name] = pa.array(
                (getattr(model, name).tobytes() for model in self.models.values()),
                pa.binary(),
            )
        table = pa.table(
            columns
            | {"usual": pa.array(map(self.usual.get, self.models), pa.float64())}
        )
        constant_columns = {"order": lit(self.order), "limit": lit(self.limit)}
        spark.createDataFrame(table).withColumns(constant_columns).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load an identifier written by ``save``."""
        rows = sorted(spark.read.parquet(path).collect())
        models = {
            row.lang: CharacterModel(
                *map(np.frombuffer, row[1:5], (np.uint64, float) * 2)
            )
            for row in rows
        }
        baselines = {row.lang: row.usual for row in rows if row.usual is not None}
        return (
            cls(rows[0].order, models, baselines, rows[0].limit)
            if rows
            else cls(ORDER, {}, {}, math.inf)
        )


def _sample_training_texts(labelled_df: DataFrame, max_texts: int) -> DataFrame:
    """Sample texts per language and assign folds. A hash pre-filter keeps only about twice the number needed."""
    valid_df = labelled_df.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    ).dropna()
    text_counts = Lookup.of(
        valid_df.groupBy("lang").agg(approx_count_distinct("text").alias("n_texts"))
    )
    sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    is_candidate = sample_key * col("n_texts") <= 2 * max_texts + 50
    candidates_df = (
        text_counts.attach(valid_df, ["lang"])
        .where(is_candidate)
        .select("lang", "text")
        .distinct()
    )
    ranked_df = candidates_df.withColumn(
        "rank",
        row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text")),
    )
    sample_df = ranked_df.where(col("rank") <= max_texts).select(
        "lang", "text", (col("rank") % _NUM_FOLDS).alias("fold")
    )
    return sample_df.repartition(
        labelled_df.sparkSession.sparkContext.defaultParallelism, "text"
    )


def _model_name(fold_col: str) -> Column:
    return concat_ws(":", fold_col, "lang")


def _calibrate(
    texts: DataFrame,
    fold_models: Mapping[str, CharacterModel],
    order: int,
    coverage: float,
) -> tuple[dict[str, float], float]:
    """Return each language's median held-out cross-entropy and the rejection threshold on the scaled excess over it."""
    model_index = (
        array_position(
            expr(array_literal(fold_models, "string")), _model_name("fold")
        ).cast("int")
        - 1
    )
    scored_df = texts.withColumn(
        "measures", _score_text(texts.sparkSession, list(fold_models.values()), order)
    )
    metrics = get("measures.entropies", model_index).alias("bits"), _entropy_scale(
        col("measures.n_symbols")
    ).alias("spread")
    held_out = scored_df.select("lang", *metrics).dropna().toArrow().to_pandas()
    if held_out.empty:
        return {}, math.inf
    baselines = held_out.groupby("lang").bits.median().round(6)
    excess = (held_out.bits - held_out.lang.map(baselines)) / held_out.spread
    # The lower bound keeps some tolerance even if the labelled texts are nearly identical.
    return baselines.to_dict(), round(
        max(_LIMIT_MARGIN * float(excess.quantile(coverage, "higher")), 1.0), 6
    )


def _score_text(
    spark: SparkSession, models: Sequence[CharacterModel], order: int
) -> Column:
    """Score ``text`` as a struct of ``n_symbols`` (0 if it has no letters) and ``entropies`` (one per model)."""
    broadcast_models = spark.sparkContext.broadcast(
        [astuple(model) for model in models]
    )

    @arrow_udf("n_symbols bigint, entropies array<double>")
    def score_batches(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_models = [CharacterModel(*arrays) for arrays in broadcast_models.value]
        for text_array in text_arrays:
            rows = []
            for batch in split_text_batches(
                [pa.record_batch({"text": text_array})], CHARACTERS_AT_ONCE
            ):
                encoded = EncodedTexts(batch["text"].to_pylist(), order)
                rows += zip(
                    encoded.lengths.tolist(),
                    cross_entropies(encoded, local_models).tolist(),
                )
            yield pa.array(
                rows,
                pa.struct(
                    [("n_symbols", pa.int64()), ("entropies", pa.list_(pa.float64()))]
                ),
            )

    text = make_valid_utf8("text")
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on the result.
    return score_batches.asNondeterministic()(when(text.rlike(r"\p{L}"), text))


def filter_by_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents in one of ``languages`` (by default, any trained language), leaving their columns unchanged."""
    predictions_df = identifier.transform(
        documents.select(document_key().alias("document"), "text")
    )
    is_excluded = (
        col("rejected")
        if languages is None
        else col("rejected") | ~col("lang_pred").isin(*languages)
    )
    join_key = unique_column_name(documents, "document")
    excluded_df = stored(
        predictions_df.where(is_excluded).select("document").distinct(), "rejected"
    ).toDF(join_key)
    return documents.join(excluded_df, document_key() == col(join_key), "left_anti")
