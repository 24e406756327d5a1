"""Embedding whitening: vectors are centred, projected onto their principal components and scaled to unit variance.

Spark sums the vectors and then their centred outer products over all rows. Only the covariance matrix, whose size
depends on the dimension alone, is decomposed on the driver. The components are broadcast, so whitening needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
)
from pyspark.sql.types import IntegralType

from airshed.llm.spectral import EPSILON, leading_eigenpairs
from airshed.llm.texts import records
from airshed.plans.checkpoints import written
from airshed.plans.frames import aggregate_by

# Caps the covariance matrix, and therefore the broadcast, at 128 MB.
MAX_DIMENSION = 4_096


@dataclass(frozen=True)
class Moments:
    """The vector count, element-wise `sums` (exact for integers) and population covariance."""

    count: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])


@dataclass(frozen=True)
class WhiteningModel:
    """The `variances` of the leading components in descending order, and their unit `directions` as columns."""

    moments: Moments
    variances: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def to_fixed_point(column: str, scale: int, offset: int = 0) -> Column:
    """Convert a vector to the integers `floor(scale * entry) + offset`, so that sums do not depend on partitioning.

    Entries that are non-finite or overflow a bigint become null.
    """
    scaled = f"double(entry) * {scale}"
    return expr(
        f"transform({column}, entry -> try_add(floor(IF(abs({scaled}) < 9e18, {scaled}, NULL)), {offset}L))"
    )


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of the valid vectors: those with only finite entries and the most common length (longest if tied)."""
    is_integral = isinstance(df.schema[column].dataType.elementType, IntegralType)
    totals = written(
        _sum_by_position(df.where(_is_finite(column)).select(column), is_integral)
    )
    count, length = totals.selectExpr("max(struct(vectors, length))").first()[0] or (
        0,
        0,
    )
    if length > MAX_DIMENSION:
        raise ValueError(f"Vectors of {length} entries are longer than {MAX_DIMENSION}")

    position_totals = sorted(
        totals.where(f"length = {length}").select("pos", "total").collect()
    )
    sums = [int(value) if is_integral else value for _, value in position_totals]
    mean = np.array([value / count for value in sums])
    return Moments(
        count,
        sums,
        _compute_scatter_matrix(
            _filter_valid_vectors(df, column, length).select(column), mean
        )
        / max(count, 1),
    )


def fit_whitening(
    df: DataFrame, components: int = MAX_DIMENSION, column: str = "embedding"
) -> WhiteningModel:
    """Fit the leading components of the valid vectors. Zero-variance components cannot be scaled and are dropped."""
    moments = compute_moments(df, column)
    variances, directions = leading_eigenpairs(moments.covariance, components)
    # Rounding errors in the products and the mean add a small spurious variance in every direction.
    noise_floor = len(moments.sums) * (
        EPSILON * np.trace(moments.covariance)
        + np.sum((8 * EPSILON * moments.mean) ** 2)
    )
    return WhiteningModel(
        moments,
        variances[variances > noise_floor],
        directions[:, variances > noise_floor],
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Replace each vector with its whitened components, dropping rows with invalid vectors. Other columns are unchanged."""
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, model.directions / np.sqrt(model.variances))
    )

    @arrow_udf("array<double>")
    def whiten_batch(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        values = (_to_matrix(vectors, len(mean)) - mean) @ projection
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
        )

    return _filter_valid_vectors(df, column, len(model.moments.sums)).withColumn(
        column, whiten_batch(column)
    )


def identity_error(df: DataFrame, column: str = "embedding") -> float:
    """Return the maximum absolute difference between the vectors' empirical covariance and the identity matrix."""
    covariance = compute_moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_whitened_components(
    embeddings: DataFrame, components: int, scale: int, offset: int = 0
) -> DataFrame:
    """Whiten each `embedding` after `to_fixed_point`, returning one row per `vec_id` and 1-based `component`.

    Each row has the `whitened` value, the vector count `n`, the component's `explained` variance ratio, the measured
    `identity_error` and the vector's `squared_distance` from the mean. `deviation` is exactly `n * n` times the squared
    distance, or null if that overflows a bigint.

    Vectors are dropped if they are null, empty, not of the most common length, or contain a null or non-finite entry.
    Duplicate rows and rows with a null id are included. Repeated eigenvalues get an arbitrary basis of their eigenspace.
    Empty or zero-variance input produces no rows. Other columns are ignored.
    """
    # The generator blocks predicate pushdown, so downstream filters do not re-evaluate the conversion.
    fixed_point_col = explode(array(to_fixed_point("embedding", scale, offset)))
    vectors = embeddings.select("vec_id", fixed_point_col.alias("embedding"))
    model = fit_whitening(vectors, components)
    valid_df = _filter_valid_vectors(vectors, "embedding", len(model.moments.sums))
    whitened_df = written(
        whiten(
            valid_df.withColumn("spread", _spread("embedding", model.moments)), model
        )
    )
    return whitened_df.select(
        "*", posexplode("embedding").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.moments.count).cast("bigint").alias("n"),
        "spread.deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(identity_error(whitened_df)).alias("identity_error"),
        "spread.squared_distance",
    )


def _is_finite(column: str) -> str:
    return f"forall({column}, entry -> abs(double(entry)) < double('inf'))"


def _filter_valid_vectors(df: DataFrame, column: str, length: int) -> DataFrame:
    return df.where(f"size({column}) = nullif({length}, 0) AND {_is_finite(column)}")


def _to_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), length)


def _sum_by_position(vectors: DataFrame, is_integral: bool) -> DataFrame:
    """Return the vector count (`vectors`) and sum (`total`) per `length` and `pos`, pre-aggregating each batch."""

    def compute_exact_sums(matrix: np.ndarray) -> pa.Array:
        # Sum the high and low 32 bits separately to avoid overflow.
        high_sums, low_sums = (
            half.sum(axis=0).tolist()
            for half in np.divmod(matrix.astype(np.int64, copy=False), 1 << 32)
        )
        return pa.array(
            [(high << 32) + low for high, low in zip(high_sums, low_sums)],
            pa.decimal128(30),
        )

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch[0]).to_numpy()
            for length in np.unique(lengths[lengths > 0]).tolist():
                matrix = _to_matrix(batch[0].filter(lengths == length), length)
                size_columns = {
                    "length": np.full(length, length),
                    "vectors": np.full(length, len(matrix)),
                }
                sums = (
                    compute_exact_sums(matrix)
                    if is_integral
                    else matrix.sum(axis=0, dtype=np.float64)
                )
                yield pa.record_batch(
                    {**size_columns, "pos": np.arange(length), "total": sums}
                )

    schema = f"length bigint, vectors bigint, pos bigint, total {'decimal(30, 0)' if is_integral else 'double'}"
    return aggregate_by(
        vectors.mapInArrow(sum_batches, schema),
        ["length", "pos"],
        vectors="sum(vectors)",
        total="sum(total)",
    )


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors. Each task emits only the upper triangle of its partial sum."""
    length = len(mean)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((length, length))
        for batch in batches:
            centred = _to_matrix(batch[0], length) - mean
            products += centred.T @ centred
        cells = np.flatnonzero(np.triu(products))
        yield pa.record_batch({"cell": cells, "product": products.flat[cells]})

    totals = aggregate_by(
        vectors.mapInArrow(sum_outer_products, "cell bigint, product double"),
        ["cell"],
        total="sum(product)",
    )
    cells = totals.toArrow()
    upper_triangle = np.zeros((length, length))
    upper_triangle.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return upper_triangle + np.triu(upper_triangle, 1).T


def _spread(column: str, moments: Moments) -> Column:
    count, mean = moments.count, moments.mean
    sums = np.array([total % 2**64 for total in moments.sums], np.uint64)

    @arrow_udf("struct<deviation: bigint, squared_distance: double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        int_matrix = _to_matrix(vectors, len(mean))
        squared_distances = np.square(int_matrix - mean).sum(axis=1)
        # Arithmetic modulo 2 ** 64 is exact unless the result overflows, which the floating-point estimate detects.
        deviations = (
            np.square(int_matrix.view(np.uint64) * np.uint64(count) - sums)
            .sum(axis=1)
            .view(np.int64)
        )
        overflow_mask = (deviations < 0) | (squared_distances * count**2 > 1.5 * 2**63)
        return records(
            deviation=pa.array(deviations, mask=overflow_mask),
            squared_distance=squared_distances,
        )

    return compute_distances(column)
