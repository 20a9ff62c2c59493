"""PCA whitening of embeddings using incremental eigendecomposition.

1. Each partition computes the spectrum of its rows with centred rank-one updates (see ``spectrum``).
2. The spectra are merged in a tree reduction, again with rank-one updates.
3. A second pass computes the covariance in the subspace of the leading eigenvectors. Diagonalising that small matrix
   (a Rayleigh-Ritz step) removes the rounding error accumulated by the updates.

Embeddings are never shuffled. Each task holds one block of rows and a few square matrices in memory, and only one
spectrum is collected to the driver.
"""

import math
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    size,
    spark_partition_id,
    struct,
    when,
)

from panelcast.llm.arrays import lengths_to_offsets
from panelcast.llm.spectrum import Spectrum, merge_means
from panelcast.llm.tables import load_arrays, save_arrays, stored
from panelcast.workspace import temporary_tables

BLOCK_BYTES = 32 << 20
# Number of blocks per update pass. This amortizes the cost of a pass, which is O(dimension^4).
RUN_BLOCKS = 32
# Number of spectra merged per task in the tree reduction.
FAN_IN = 8
# Number of extra eigenvectors refined along with the requested ones, in case their eigenvalues are nearly tied.
GUARD_COMPONENTS = 8
# Directions with less than this fraction of the total variance are rounding noise and are dropped.
NEGLIGIBLE_VARIANCE = 1e-13

_SPECTRUM = "part bigint, n bigint, mean array<double>, values array<double>, vectors array<double>"


def is_finite_vector(vector: Column) -> Column:
    """Check that an array is non-empty and contains only finite numbers."""
    elements = vector.cast("array<double>")
    # Spark orders NaN above infinity, and array_contains returns null if there is no match and the array has a null.
    return coalesce(
        (array_max(elements) < math.inf) & ~array_contains(elements, -math.inf),
        lit(False),
    )


@dataclass(frozen=True)
class Whitener:
    """PCA whitening model holding the leading principal components of ``n`` vectors, in descending order of variance.

    Covariances are normalized by ``n``. Each column of ``components`` is a unit vector whose largest-magnitude entry
    is positive. Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """

    spectrum: Spectrum
    n_components: int | None
    components: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        n_components: int | None = None,
        column: str = "embedding",
        block_bytes: int = BLOCK_BYTES,
    ) -> "Whitener":
        """Fit up to ``n_components`` components (all by default) on the valid vectors in ``column``.

        A vector is valid if it is non-null, non-empty, contains only finite numbers and has the most common length
        among such vectors (ties go to the longer length). Rows are not deduplicated. Zero-variance directions are
        dropped, so a single vector or an empty DataFrame yields no components.
        """
        return cls(
            Spectrum.empty(0), n_components, np.zeros((0, 0)), np.zeros(0)
        ).extend(rows, column, block_bytes)

    def extend(
        self, rows: DataFrame, column: str = "embedding", block_bytes: int = BLOCK_BYTES
    ) -> "Whitener":
        """Return a whitener incrementally updated with ``rows``, without rereading previously fitted vectors.

        If any vectors have already been fitted, only new vectors of the same length are valid.
        """
        previous = self.spectrum
        vectors = rows.select(col(column).alias("vector")).filter(
            is_finite_vector(col("vector"))
        )
        dimension = len(previous.mean) or _most_common_length(vectors)
        vectors = vectors.filter(size("vector") == dimension)
        with temporary_tables():
            new = dimension and _merge_spectra(
                stored(
                    _compute_partition_spectra(vectors, dimension, block_bytes),
                    "spectra",
                )
            )
        if not new:
            return self

        merged = previous + new
        max_components = dimension if self.n_components is None else self.n_components
        basis, _ = np.linalg.qr(
            merged.vectors[:, ::-1][:, : max_components + GUARD_COMPONENTS]
        )
        covariance = projected_covariance(vectors, "vector", new.mean, basis) * (
            new.n / merged.n
        )
        if previous.n:
            projected = (
                np.vstack(
                    [
                        previous.directions,
                        merge_means(previous.n, previous.mean, new.n, new.mean)[2],
                    ]
                )
                @ basis
            )
            covariance += projected.T @ projected / merged.n
        variances, rotation = np.linalg.eigh(covariance)
        top_idx = np.flatnonzero(
            variances > NEGLIGIBLE_VARIANCE * merged.values.sum() / merged.n
        )[::-1][:max_components]
        components = basis @ rotation[:, top_idx]
        components *= np.sign(
            components[np.abs(components).argmax(axis=0), np.arange(len(top_idx))]
        )
        return Whitener(merged, self.n_components, components, variances[top_idx])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the whitener as a new table, including the spectrum required by ``extend``."""
        limit = np.array([] if self.n_components is None else [self.n_components])
        model_arrays = {
            "limit": limit,
            "components": self.components,
            "variances": self.variances,
        }
        save_arrays(spark, path, vars(self.spectrum) | model_arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitener":
        """Load a whitener written by ``save``."""
        arrays = load_arrays(spark, path)
        spectrum = Spectrum(
            int(arrays["n"]), arrays["mean"], arrays["values"], arrays["vectors"]
        )
        return cls(
            spectrum,
            next(map(int, arrays["limit"]), None),
            arrays["components"],
            arrays["variances"],
        )

    @property
    def n(self) -> int:
        return self.spectrum.n

    @property
    def mean(self) -> np.ndarray:
        return self.spectrum.mean

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances * self.n / self.spectrum.values.sum()).tolist()

    def transform(
        self, rows: DataFrame, column: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """Add each vector's projection onto the components, scaled to unit variance. Invalid vectors yield null."""
        broadcast_params = rows.sparkSession.sparkContext.broadcast(
            (self.mean, self.components / np.sqrt(self.variances))
        )

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_params.value
            offsets = lengths_to_offsets(
                vectors.is_valid().to_numpy(zero_copy_only=False) * projection.shape[1]
            )
            whitened = (_to_matrix(vectors, len(mean)) - mean) @ projection
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), whitened.ravel(), mask=vectors.is_null()
            )

        is_valid = is_finite_vector(col(column)) & (size(column) == len(self.mean))
        return rows.withColumn(output, whiten(when(is_valid, col(column))))

    def identity_error(self, whitened_df: DataFrame, column: str = "whitened") -> float:
        """Return the maximum absolute difference between the covariance of whitened rows and the identity matrix.

        On the training data this is just rounding error. On other data it measures drift.
        """
        identity = np.eye(len(self.variances))
        covariance = projected_covariance(
            whitened_df, column, np.zeros(len(identity)), identity
        )
        return float(np.abs(covariance - identity).max(initial=0))


def projected_covariance(
    rows: DataFrame, column: str, origin: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the covariance of the non-null vectors projected onto ``basis``.

    ``origin`` should be close to their mean for numerical stability.
    """
    broadcast_params = rows.sparkSession.sparkContext.broadcast((origin, basis))
    gram_size = basis.shape[1] + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centre, directions = broadcast_params.value
        gram = np.zeros((gram_size, gram_size))
        for batch in batches:
            coordinates = np.insert(
                (_to_matrix(batch[0], len(centre)) - centre) @ directions, 0, 1, axis=1
            )
            gram += coordinates.T @ coordinates
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    partial_sums = rows.select(column).mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    sums = np.zeros((gram_size, gram_size))
    sums.flat[cell_totals["cell"].to_numpy()] = cell_totals["product"].to_numpy()
    means = sums / max(sums[0, 0], 1)
    return means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])


def _most_common_length(vectors: DataFrame) -> int:
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    return length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(vectors) - vectors.null_count, dimension)
    )


def _iter_matrix_blocks(
    batches: Iterable[pa.RecordBatch], dimension: int, n_rows: int
) -> Iterator[np.ndarray]:
    """Rechunk Arrow batches of vectors into matrices of ``n_rows`` rows. The last matrix may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(_to_matrix(batch[0], dimension))
        if (n_buffered := sum(map(len, buffer))) >= n_rows:
            *full_blocks, remainder = np.split(
                np.vstack(buffer), range(n_rows, n_buffered + 1, n_rows)
            )
            buffer = [remainder]
            yield from full_blocks
    if any(map(len, buffer)):
        yield np.vstack(buffer)


def _compute_partition_spectra(
    vectors: DataFrame, dimension: int, block_bytes: int
) -> DataFrame:
    def compute_spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_matrix_blocks(
            batches, dimension, max(block_bytes // (8 * dimension), 1)
        )
        block_groups = (
            chain([first], islice(blocks, RUN_BLOCKS - 1)) for first in blocks
        )
        spectrum = reduce(Spectrum.with_blocks, block_groups, Spectrum.empty(dimension))
        if spectrum.n:
            yield _spectrum_to_batch(0, spectrum)

    return vectors.mapInArrow(compute_spectrum, _SPECTRUM).withColumn(
        "part", spark_partition_id().cast("bigint")
    )


def _merge_spectra(spectra_df: DataFrame) -> Spectrum | None:
    """Merge the spectra with a tree reduction in deterministic order. Return None if there are none."""

    def merge_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        return pa.table(
            _spectrum_to_batch(
                key[0].as_py(),
                reduce(operator.add, _spectra_from_table(group.sort_by("part"))),
            )
        )

    max_part = spectra_df.agg(F.max("part")).first()[0]
    while max_part:
        partitioned = spectra_df.withColumn(
            "parent", expr(f"part div {FAN_IN}")
        ).repartition(max_part // FAN_IN + 1, "parent")
        spectra_df = partitioned.groupBy("parent").applyInArrow(merge_group, _SPECTRUM)
        max_part = max_part // FAN_IN
    return next(_spectra_from_table(spectra_df.toArrow()), None)


def _spectrum_to_batch(part: int, spectrum: Spectrum) -> pa.RecordBatch:
    arrays = {
        "mean": spectrum.mean,
        "values": spectrum.values,
        "vectors": spectrum.vectors.ravel(),
    }
    return pa.RecordBatch.from_pylist([{"part": part, "n": spectrum.n} | arrays])


def _spectra_from_table(table: pa.Table) -> Iterator[Spectrum]:
    for row in range(len(table)):
        mean, values, vectors = (
            table[name][row].values.to_numpy() for name in ("mean", "values", "vectors")
        )
        yield Spectrum(
            table["n"][row].as_py(), mean, values, vectors.reshape(len(mean), -1)
        )
