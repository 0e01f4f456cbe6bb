"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance matrix is never materialized. Vectors are packed once into a table of dense blocks, and each pass
centers them and multiplies ``X.T @ X`` by a tall-skinny matrix. Each task returns one matrix of that shape, so memory
and network I/O scale with dimensions times components, regardless of row count. Only these matrices are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id
from pyspark.sql.types import StructType

from threadmill.llm.chebyshev import Eigenpairs, leading_eigenpairs
from threadmill.runtime.files import publishing, read_metadata_file, write_metadata_file
from threadmill.runtime.sizing import input_bytes, get_target_task_bytes
from threadmill.runtime.workspace import discarding_intermediates, materialize

_MODEL_FILE = "whitening.json"
_VALUES_PER_BLOCK = 2**17
_MIN_TASK_BYTES = 2 * 2**20

# Maximum number of partial sums combined by any one task or by the driver.
_FAN_IN = 64


@dataclass(frozen=True)
class Whitening:
    """Model fitted on ``count`` vectors, with their per-dimension ``sums``, total ``variance`` and ``components``.

    ``identity_error`` is the maximum absolute difference between the whitened covariance and the identity matrix.
    """

    count: int
    sums: np.ndarray
    variance: float
    components: Eigenpairs
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.components.values / self.variance

    def save(self, spark: SparkSession, path: str) -> Whitening:
        """Save the model to a new directory at full precision, so later vectors are projected into the same space."""
        with publishing(spark, path) as staging_dir:
            write_metadata_file(
                spark,
                f"{staging_dir}/{_MODEL_FILE}",
                json.dumps(asdict(self), default=np.ndarray.tolist),
            )
        return self

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        def convert_lists_to_arrays(fields: dict) -> dict:
            return {
                name: np.array(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }

        state = json.loads(
            read_metadata_file(spark, f"{path}/{_MODEL_FILE}"),
            object_hook=convert_lists_to_arrays,
        )
        eigenpairs = state.pop("components")
        eigenpairs["vectors"] = eigenpairs["vectors"].reshape(
            len(state["sums"]), len(eigenpairs["values"])
        )
        return cls(**state, components=Eigenpairs(**eigenpairs))


def fit_whitening(
    df: DataFrame,
    components: int = 8,
    column: str = "embedding",
    tolerance: float = 1e-13,
    seed: int = 0,
) -> Whitening:
    """Fit the leading principal components of the valid vectors in an array column, using population covariance.

    A vector is invalid if it is null or empty, contains a null or non-finite value, or does not have the most common
    length (ties go to the longer one). Duplicate rows are all counted. Zero-variance directions cannot be whitened, so
    too few or too similar vectors yield fewer components, possibly none. Each component's largest-magnitude entry is
    positive, and components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    if components < 1:
        raise ValueError("whitening needs at least one component")
    with discarding_intermediates(df.sparkSession):
        packed_df = materialize(
            df.select(column).mapInArrow(
                _pack_blocks, "size int, rows long, slab binary"
            )
        )
        most_common = (
            packed_df.groupBy("size")
            .agg(F.sum("rows").alias("n"))
            .sort(desc("n"), desc("size"))
            .first()
        )
        if most_common is None:
            return Whitening(
                0,
                np.empty(0),
                0.0,
                Eigenpairs(np.empty(0), np.empty((0, 0)), np.empty(0), 0),
                0.0,
            )
        size, count = most_common
        blocks_df = packed_df.filter(col("size") == size)
        sums = _tree_sum_blocks(blocks_df, lambda rows: rows.sum(axis=0))
        mean = sums / count

        def multiply_by_covariance(matrix: np.ndarray) -> np.ndarray:
            return (
                _tree_sum_blocks(
                    blocks_df, lambda rows: rows.T @ (rows @ matrix), mean
                ).reshape(matrix.shape)
                / count
            )

        eigenpairs = leading_eigenpairs(
            multiply_by_covariance, size, components, tolerance, seed
        )
        projection = _projection_matrix(eigenpairs)

        def compute_second_moments(rows: np.ndarray) -> np.ndarray:
            whitened = rows @ projection
            return np.append(np.vdot(rows, rows), whitened.T @ whitened)

        variance, *covariance = (
            _tree_sum_blocks(blocks_df, compute_second_moments, mean) / count
        )
    identity_error = np.abs(covariance - np.eye(len(eigenpairs.values)).ravel()).max(
        initial=0
    )
    return Whitening(count, sums, float(variance), eigenpairs, float(identity_error))


def whiten(
    df: DataFrame, model: Whitening, *carried: Column | str, column: str = "embedding"
) -> DataFrame:
    """Whiten each valid vector that matches the model's dimension, dropping all other rows.

    Returns the ``carried`` passthrough columns and a ``whitened`` array with one value per component.
    """
    input_df = df.select(*carried, col(column).alias("_vector"))
    schema = StructType(
        [*input_df.schema[:-1], *StructType.fromDDL("whitened array<double>")]
    )
    column_names = schema.names
    mean = model.sums / max(model.count, 1)
    projection = _projection_matrix(model.components)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_columns, vectors = batch.columns
            indices, matrix = _filter_valid_vectors(vectors, len(mean))
            offsets = np.arange(len(indices) + 1, dtype=np.int32) * projection.shape[1]
            whitened = pa.ListArray.from_arrays(
                offsets, ((matrix - mean) @ projection).ravel()
            )
            yield pa.record_batch(
                [*(values.take(indices) for values in passthrough_columns), whitened],
                column_names,
            )

    return input_df.mapInArrow(project_batches, schema)


def _projection_matrix(components: Eigenpairs) -> np.ndarray:
    vectors = components.vectors
    signs = np.where(
        vectors.max(axis=0, initial=0) >= -vectors.min(axis=0, initial=0), 1, -1
    )
    return vectors * signs / np.sqrt(components.values)


def _filter_valid_vectors(
    vectors: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and a matrix of the finite vectors of length ``size``. Arrow converts null values to NaN."""
    indices = np.flatnonzero(
        (pc.list_value_length(vectors).fill_null(0).to_numpy() == size) & (size > 0)
    )
    values = vectors.take(indices).flatten().cast(pa.float64(), safe=False)
    matrix = values.to_numpy(zero_copy_only=False).reshape(len(indices), size)
    is_finite = np.isfinite(matrix).all(axis=1)
    return indices[is_finite], matrix[is_finite]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors of equal length into dense blocks, downcasting to float32 when that is lossless."""
    for batch in batches:
        for size in filter(None, pc.list_value_length(batch[0]).unique().to_pylist()):
            _, matrix = _filter_valid_vectors(batch[0], size)
            rows_per_block = _VALUES_PER_BLOCK // size + 1
            for block in (
                matrix[start : start + rows_per_block]
                for start in range(0, len(matrix), rows_per_block)
            ):
                block_f32 = block.astype(np.float32)
                block_bytes = (
                    block_f32 if np.array_equal(block_f32, block) else block
                ).tobytes()
                yield pa.record_batch(
                    {
                        "size": pa.array([size], pa.int32()),
                        "rows": [len(block)],
                        "slab": [block_bytes],
                    }
                )


def _tree_sum_blocks(
    blocks_df: DataFrame,
    func: Callable[[np.ndarray], np.ndarray],
    mean: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the flattened sum of ``func(block - mean)`` over all blocks, using a single-pass tree aggregation."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_rows = (row for batch in batches for row in zip(*batch.columns))
        return _sum_to_batch(
            func(_unpack_block(*row) - mean).ravel() for row in block_rows
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_to_batch(
            np.frombuffer(total.as_buffer()) for batch in batches for total in batch[0]
        )

    # Fitting takes many passes, so size the task count to the data to limit scheduling overhead.
    spark = blocks_df.sparkSession
    size_bytes = input_bytes(blocks_df)
    num_tasks = max(
        size_bytes // get_target_task_bytes(spark),
        min(size_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism),
        1,
    )
    partial_sums_df = blocks_df.coalesce(num_tasks).mapInArrow(
        sum_partition, "total binary"
    )
    while num_tasks > _FAN_IN:
        num_tasks = -(-num_tasks // _FAN_IN)
        keyed_df = partial_sums_df.withColumn("task", spark_partition_id())
        partial_sums_df = keyed_df.repartitionById(num_tasks, "task").mapInArrow(
            merge_partial_sums, "total binary"
        )
    return sum(np.frombuffer(row.total) for row in partial_sums_df.collect())


def _unpack_block(size: pa.Scalar, rows: pa.Scalar, slab: pa.Scalar) -> np.ndarray:
    shape = (rows.as_py(), size.as_py())
    data = slab.as_buffer()
    return (
        np.frombuffer(data, f"f{len(data) // (shape[0] * shape[1])}")
        .reshape(shape)
        .astype(np.float64)
    )


def _sum_to_batch(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (first := next(arrays, None)) is not None:
        yield pa.record_batch({"total": [sum(arrays, first).tobytes()]})
