"""Vectorized latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach, 2010).

MLlib runs inference one document at a time and repeats it whenever a pass samples that document again. Here each task
processes blocks of documents as arrays, and each document only once per pass. The updates, convergence criterion and
random sampling match MLlib's online optimizer, so the same seed gives the same model in both, up to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    lit,
    monotonically_increasing_id,
    unwrap_udt,
)

# A document has converged when the mean absolute change in its topic weights is at most this value.
_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0
_MIN_PROBABILITY = 1e-100

# Values per block (documents x features x topics), chosen so that a block fits in the CPU cache.
_VALUES_PER_BLOCK = 2**18

# The coefficients of z ** -12 to z ** -2 in exp(digamma(z + 1 / 2)) / z.
_EXP_DIGAMMA_COEFFICIENTS = (
    -0.0207346758244,
    0.00736503326931,
    -0.00395355744897,
    10313 / 2903040,
    -37 / 5760,
    1 / 24,
)


def bag_of_words(vector_col: str) -> Column:
    """Extract the ``indices`` and ``values`` from a column of sparse count vectors."""
    return unwrap_udt(vector_col).dropFields("type", "size")


def fit_topics(
    corpus: DataFrame,
    features: int,
    topics: int,
    passes: int,
    alpha: float,
    smoothing: float,
    offset: float,
    seed: int,
) -> LocalLDAModel:
    """Fit an LDA model on a :func:`bag_of_words` column named ``bag``. Cache ``corpus``, as every pass reads it.

    Each pass samples the corpus with replacement at a fraction of 1. ``alpha``, ``smoothing`` and ``offset``
    correspond to MLlib's ``docConcentration``, ``topicConcentration`` and ``learningOffset``.
    """
    spark = corpus.sparkSession
    estimator = LDA(
        k=topics,
        maxIter=0,
        subsamplingRate=1.0,
        docConcentration=[alpha],
        optimizeDocConcentration=False,
        topicConcentration=smoothing,
        learningOffset=offset,
        seed=seed,
    )
    # The random initialization depends only on the seed and the number of features.
    initial_model = estimator.fit(
        spark.range(1, numPartitions=1).select(_zero_vector(features).alias("features"))
    )
    weights = initial_model.topicsMatrix().toArray()
    rng = spark._jvm.java.util.Random(seed)
    rng.nextLong()  # Skip the value that seeded the initial model.
    indexed = corpus.select(monotonically_increasing_id().alias("row"), "bag")
    num_partitions = indexed.rdd.getNumPartitions()
    for iteration in range(1, passes + 1):
        sample_df, pass_seed = indexed.sample(True, 1.0, rng.nextLong()), rng.nextLong()
        initial_gammas = [
            _initial_topic_weights(spark, topics, pass_seed + partition)
            for partition in range(num_partitions)
        ]
        step_size = (offset + iteration) ** -estimator.getLearningDecay()
        weights = (1 - step_size) * weights + step_size * (
            _expected_topic_counts(sample_df, weights, alpha, initial_gammas)
            + smoothing
        )
    return _build_lda_model(spark, initial_model, weights, passes)


def infer_topics(spark: SparkSession, model: LocalLDAModel, bag: Column) -> Column:
    """Infer the topic ``mix`` (matching ``model.transform``) and log ``likelihood`` of a :func:`bag_of_words`."""
    weights, (alpha,) = model.topicsMatrix().toArray(), model.getDocConcentration()
    broadcast_params = spark.sparkContext.broadcast(
        (
            _exp_dirichlet_expectation(weights),
            np.ascontiguousarray(weights / weights.sum(axis=0)),
        )
    )
    initial_gamma = _initial_topic_weights(
        spark, model.getK(), model._java_obj.oldLocalModel().seed()
    )

    @arrow_udf("mix array<double>, likelihood double")
    def infer(bags: pa.Array) -> pa.Array:
        exp_elog_beta, word_probs = broadcast_params.value
        topic_probs = np.zeros((len(bags), len(initial_gamma)))
        log_likelihoods = np.zeros(len(bags))
        for rows, features, counts in _iter_padded_blocks(bags, len(initial_gamma)):
            gamma = _settle(exp_elog_beta[features], counts, initial_gamma, alpha)
            topic_probs[rows] = gamma / gamma.sum(axis=1, keepdims=True)
            log_likelihoods[rows] = (
                counts
                * np.log(_weighted_topic_sum(word_probs[features], topic_probs[rows]))
            ).sum(axis=1)
        topic_lists = pa.ListArray.from_arrays(
            np.arange(len(bags) + 1) * len(initial_gamma), topic_probs.ravel()
        )
        return pa.StructArray.from_arrays(
            [topic_lists, pa.array(log_likelihoods)], ["mix", "likelihood"]
        )

    return infer(bag)


def _expected_topic_counts(
    sample_df: DataFrame, weights: np.ndarray, alpha: float, starts: list[np.ndarray]
) -> np.ndarray:
    """Compute each feature's expected count per topic. ``starts`` holds the initial topic weights per partition."""
    spark = sample_df.sparkSession
    topics = weights.shape[1]
    topic_cols = [f"topic_{topic}" for topic in range(topics)]
    broadcast_params = spark.sparkContext.broadcast(
        (_exp_dirichlet_expectation(weights), starts)
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        exp_elog_beta, initial_gammas = broadcast_params.value
        initial_gamma = initial_gammas[TaskContext.get().partitionId()]
        sums = np.zeros(exp_elog_beta.shape[::-1])
        for batch in batches:
            _, first_seen, sample_counts = np.unique(
                batch["row"].to_numpy(), return_index=True, return_counts=True
            )
            for rows, features, counts in _iter_padded_blocks(
                batch["bag"].take(first_seen), topics
            ):
                block_exp_elog_beta = exp_elog_beta[features]
                exp_elog_theta = _exp_digamma(
                    _settle(block_exp_elog_beta, counts, initial_gamma, alpha)
                )
                scaled_counts = (
                    counts
                    * sample_counts[rows, None]
                    / _weighted_topic_sum(block_exp_elog_beta, exp_elog_theta)
                )
                for topic_sums, doc_weights in zip(sums, exp_elog_theta.T):
                    np.add.at(
                        topic_sums,
                        features.ravel(),
                        (scaled_counts * doc_weights[:, None]).ravel(),
                    )
        seen_features = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [seen_features, *(sums[:, seen_features] * exp_elog_beta[seen_features].T)],
            ["feature", *topic_cols],
        )

    partial_counts = sample_df.mapInArrow(
        compute_partial_counts,
        ", ".join(["feature long", *(f"{name} double" for name in topic_cols)]),
    )
    features, *totals = (
        partial_counts.groupBy("feature").sum(*topic_cols).toArrow().columns
    )
    broadcast_params.destroy()
    expected_counts = np.zeros(weights.shape)
    expected_counts[features.to_numpy()] = np.column_stack(totals)
    return expected_counts


def _iter_padded_blocks(
    bags: pa.StructArray, topics: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of non-empty bags, longest first, as row indices, features and counts. Padding has zero counts."""
    lengths = bags.field("indices").value_lengths().to_numpy()
    features, counts = (
        bags.field(name).flatten().to_numpy() for name in ("indices", "values")
    )
    offsets = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])
        rows, remaining = np.split(
            remaining, [max(_VALUES_PER_BLOCK // (len(positions) * topics), 1)]
        )
        mask = positions < lengths[rows, None]
        flat_indices = (offsets[rows, None] + positions) * mask
        yield rows, features[flat_indices].astype(np.intp), counts[flat_indices] * mask


def _settle(
    exp_elog_beta: np.ndarray, counts: np.ndarray, start: np.ndarray, alpha: float
) -> np.ndarray:
    """Run the variational E-step on a block, updating each document's topic weights (gamma) until they converge."""
    gamma = np.tile(start, (len(counts), 1))
    final_gamma, rows, active = (
        np.empty_like(gamma),
        np.arange(len(counts)),
        np.ones(len(counts), bool),
    )
    while len(rows):
        exp_elog_theta = _exp_digamma(gamma)
        prev_gamma = gamma
        gamma = (
            exp_elog_theta
            * (
                (counts / _weighted_topic_sum(exp_elog_beta, exp_elog_theta))[:, None]
                @ exp_elog_beta
            )[:, 0]
            + alpha
        )
        converged = active & ~(
            np.einsum("ij->i", np.abs(gamma - prev_gamma)) > _TOLERANCE * len(start)
        )
        final_gamma[rows[converged]] = gamma[converged]
        active ^= converged
        # Compacting copies the arrays, so keep converged documents until there are enough to justify the cost.
        if 3 * np.count_nonzero(active) < 2 * len(rows):
            exp_elog_beta, counts, gamma, rows, active = (
                values[active]
                for values in (exp_elog_beta, counts, gamma, rows, active)
            )
    return final_gamma


def _weighted_topic_sum(
    values_by_topic: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Sum over topics for each feature of each document, weighted by that document's topic weights."""
    return (values_by_topic @ topic_weights[:, :, None])[:, :, 0] + _MIN_PROBABILITY


def _exp_dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Return the exponential of each feature's expected log probability in each topic."""
    return np.ascontiguousarray(
        _exp_digamma(weights) / _exp_digamma(weights.sum(axis=0))
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` from the asymptotic series at ``x + 6`` and six recurrence steps, taken in pairs."""
    z, pair_product = x + 5.5, x * (x + 5)
    inv_z_squared = 1 / (z * z)
    series = inv_z_squared * _EXP_DIGAMMA_COEFFICIENTS[0]
    for coefficient in _EXP_DIGAMMA_COEFFICIENTS[1:]:
        series += coefficient
        series *= inv_z_squared
    recurrence = (
        (-5 - 2 * x)
        * ((3 * pair_product + 20) * pair_product + 24)
        / (pair_product * (pair_product + 4) * (pair_product + 6))
    )
    # MLlib's digamma is up to 3e-9 too low. Reproduce that bias so results match the model's own transform.
    bias_denominator = np.square(np.square(np.maximum(x, x - np.floor(x) + 49)))
    return z * (series + 1) * np.exp(recurrence - 1 / 60 / bias_denominator)


def _initial_topic_weights(spark: SparkSession, topics: int, seed: int) -> np.ndarray:
    """Return the initial topic weights, all near 1, that MLlib uses for document inference with this seed."""
    jvm = spark._jvm
    rng = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")(
        _split_seed(spark, seed)
    )
    rand_basis = getattr(jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma_dist = getattr(jvm, "breeze.stats.distributions.Gamma")(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, rand_basis
    )
    return np.array(gamma_dist.sample(topics).mkString(" ").split(), float)


def _split_seed(spark: SparkSession, seed: int):
    """Split a seed into two 32-bit words. Py4J would pass a small seed as an int, which gives a different sequence."""
    words = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    words[0], words[1] = np.array([seed % 2**64], ">u8").view(">i4").tolist()
    return words


def _zero_vector(features: int) -> Column:
    return array_to_vector(array_repeat(lit(0.0), features))


def _build_lda_model(
    spark: SparkSession, start: LocalLDAModel, weights: np.ndarray, passes: int
) -> LocalLDAModel:
    """Build a model from the params of ``start`` and the learned weights via the JVM, as PySpark has no API for it."""
    spark_package = spark._jvm.org.apache.spark
    java_model = start._java_obj
    topics_matrix = _py2java(
        spark.sparkContext, Matrices.dense(*weights.shape, weights.ravel("F"))
    )
    alpha = java_model.oldLocalModel().docConcentration()
    mllib_model = spark_package.mllib.clustering.LocalLDAModel(
        topics_matrix, alpha, start.getTopicConcentration(), _INIT_GAMMA_SHAPE
    )
    model = LocalLDAModel(
        spark_package.ml.clustering.LocalLDAModel(
            start.uid, len(weights), mllib_model, spark._jsparkSession
        )
    )
    return start._copyValues(model, {start.maxIter: passes})
