import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import CONFLICTING_COLUMNS, read_table_rows
from threadmill.llm import whitening
from threadmill.llm.chebyshev import leading_eigenpairs
from threadmill.llm.jobs import whiten_embeddings
from threadmill.llm.queries import whitened_embeddings
from threadmill.llm.whitening import Whitening, fit_whitening, whiten

SPECTRA = {
    "flat": np.linspace(1.2, 1.0, 64),
    "flat beside a constant dimension": np.append(np.linspace(1.2, 1.0, 63), 0),
    "one value far above": np.append(1e7, np.linspace(1.2, 1.0, 99)),
    "power law": 1 / np.arange(1, 301) ** 2,
    "steep": 0.1 ** np.arange(40),
    "all equal": np.ones(50),
    "more ties than the block holds": np.append(np.ones(40), np.linspace(0.9, 0.1, 60)),
    "nearly tied": np.append(1 - 1e-9 * np.arange(60), np.zeros(20)),
    "rank three": np.append([3.0, 2.0, 1.0], np.zeros(61)),
    "rank twelve": np.append(np.arange(12.0, 0, -1), np.zeros(52)),
    "five dimensions": np.arange(5.0, 0, -1),
    "zero": np.zeros(30),
}


def solve_for_spectrum(spectrum: np.ndarray):
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))
    matrix = basis * spectrum @ basis.T
    return matrix, leading_eigenpairs(
        lambda block: matrix @ block, len(spectrum), 8, 1e-13
    )


def vectors(spark, rows: list, partitions: int = 3):
    columns = pa.array(range(len(rows)), pa.int64()), pa.array(
        rows, pa.list_(pa.float64())
    )
    table = pa.table(list(columns), ["vec_id", "embedding"])
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "whitened", "_vector", "slab", "rows"], lit("extra")
    )
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def whiten_with_numpy(
    rows: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    top_eigenvalues = eigenvalues[::-1][:n_components]
    eigenvectors = eigenvectors[:, ::-1][:, :n_components]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(n_components)]
    )
    return (rows - rows.mean(axis=0)) @ eigenvectors / np.sqrt(
        top_eigenvalues
    ), top_eigenvalues / eigenvalues.sum()


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_and_orthonormal_for_any_spectrum(name):
    spectrum = SPECTRA[name]
    matrix, eigenpairs = solve_for_spectrum(spectrum)
    assert eigenpairs.values == pytest.approx(spectrum[:8][spectrum[:8] > 0], rel=1e-7)
    assert (
        np.abs(
            matrix @ eigenpairs.vectors - eigenpairs.vectors * eigenpairs.values
        ).max(initial=0)
        <= 1e-12 * spectrum[0]
    )
    assert eigenpairs.vectors.T @ eigenpairs.vectors == pytest.approx(
        np.eye(len(eigenpairs.values)), abs=1e-12
    )


def test_chebyshev_filter_needs_10x_fewer_passes_than_subspace_iteration():
    spectrum = SPECTRA["flat"]
    unfiltered_passes = math.log(1e-13) / math.log(spectrum[24] / spectrum[7])
    assert 5 < solve_for_spectrum(spectrum)[1].passes < unfiltered_passes / 10


def test_block_width_and_pass_count_are_bounded_for_high_dimensional_isotropic_vectors():
    matrix = np.cov(np.random.default_rng(0).normal(size=(768, 4_000)))
    block_widths = set()

    def matmul_spy(block: np.ndarray) -> np.ndarray:
        block_widths.add(block.shape[1])
        return matrix @ block

    eigenpairs = leading_eigenpairs(matmul_spy, 768, 8, 1e-13)
    assert eigenpairs.values == pytest.approx(
        np.linalg.eigvalsh(matrix)[:-9:-1], rel=1e-12
    )
    assert eigenpairs.passes < 60 and max(block_widths) < 768 / 10


def test_report_matches_dense_eigendecomposition(spark, tables):
    input_rows = sorted(
        read_table_rows(tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantized = (
        np.floor(1024 * np.array([row["embedding"] for row in input_rows])).astype(
            np.int64
        )
        + 100_000
    )
    expected, explained_variance_ratio = whiten_with_numpy(quantized, 8)
    report = (
        whitened_embeddings(spark, tables)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    assert report.vec_id.tolist() == [
        row["vec_id"] for row in input_rows for _ in range(8)
    ]
    assert report.component.tolist() == [*range(1, 9)] * len(input_rows) and set(
        report.n
    ) == {len(input_rows)}
    assert (
        report.deviation[::8].tolist()
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )
    assert report.whitened.to_numpy() == pytest.approx(expected.ravel(), abs=1e-9)
    assert report.explained[:8].to_numpy() == pytest.approx(
        explained_variance_ratio, rel=1e-12
    )
    assert report.identity_error.nunique() == 1 and report.identity_error.max() < 1e-12


def test_report_drops_vectors_that_cannot_be_quantized(spark, tmp_path):
    invalid_vectors = [
        None,
        *([0.5, value] for value in (None, math.nan, math.inf, -math.inf, 1e300)),
    ]
    vectors(spark, [[-0.0001, 1.0], [0.001, 1.0], *invalid_vectors]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert sorted(map(tuple, whitened_embeddings(spark, str(tmp_path)).collect())) == [
        pytest.approx((0, 1, 2, 4, -1.0, 1.0, 0.0, "4")),
        pytest.approx((1, 1, 2, 4, 1.0, 1.0, 0.0, "4")),
    ]


def test_deviation_overflowing_int64_is_preserved_as_string(spark, tmp_path):
    vectors(spark, [[0.0, 1.0], [1e9 + 1 / 1024, 2.0]]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = (
        whitened_embeddings(spark, str(tmp_path))
        .select("deviation", "deviation_digits")
        .collect()
    )
    assert set(map(tuple, result)) == {(None, str((1024 * 10**9 + 1) ** 2 + 1024**2))}


def test_drops_invalid_vectors_and_counts_duplicates(spark):
    valid_vectors = (np.random.default_rng(2).normal(size=(40, 4)) + 1e6).tolist()
    valid_vectors += valid_vectors[:1] * 20
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0, 3.0],
        [1.0, math.nan, 2.0, 3.0],
        [math.inf, 0.0, 0.0, 0.0],
        [1.0],
        [0.5] * 9_000,
    ]
    df = vectors(spark, valid_vectors + invalid_vectors)
    model = fit_whitening(df, components=3)
    whitened_by_id = dict(whiten(df, model, "vec_id").collect())
    assert sorted(whitened_by_id) == list(range(60)) and model.count == 60
    expected, _ = whiten_with_numpy(np.array(valid_vectors), 3)
    assert np.array([whitened_by_id[vec_id] for vec_id in range(60)]) == pytest.approx(
        expected, abs=1e-7
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([None, []], []),
        ([[1.0, 2.0]] * 3, [[]] * 3),
        ([[0.0, 5.0], [4.0, 5.0]], [[-1.0], [1.0]]),
    ],
)
def test_zero_variance_directions_produce_no_components(spark, rows, expected):
    df = vectors(spark, rows)
    result = sorted(whiten(df, fit_whitening(df), "vec_id").collect())
    assert [np.round(row.whitened, 9).tolist() for row in result] == expected


def test_saved_model_projects_new_vectors_into_same_space(spark, tmp_path):
    rows = (np.random.default_rng(4).normal(size=(30, 5)) * np.arange(1, 6)).tolist()
    reports, outputs = [], []
    for name, input_rows in [("first", rows), ("later", [*rows[:2], [1.0], None])]:
        vectors(spark, input_rows).select("vec_id", "embedding").write.parquet(
            f"{tmp_path}/{name}"
        )
        paths = f"{tmp_path}/{name}", f"{tmp_path}/{name}-whitened"
        reports.append(
            whiten_embeddings(
                spark, *paths, components=3, saved_model=f"{tmp_path}/model"
            )
        )
        outputs.append(
            np.array(
                [row.whitened for row in sorted(spark.read.parquet(paths[1]).collect())]
            )
        )
    assert reports[1] == reports[0] | dict(written=2, dropped=2)
    assert outputs[1] == pytest.approx(outputs[0][:2], abs=1e-14)


def test_model_fitted_on_empty_input_can_be_saved_and_loaded(spark, out):
    fit_whitening(vectors(spark, [])).save(spark, out)
    assert whiten(vectors(spark, [[1.0]]), Whitening.load(spark, out)).isEmpty()


def test_tree_aggregation_of_partial_sums_matches_numpy(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(whitening, "_FAN_IN", 2)
    rows = np.random.default_rng(3).normal(size=(3_000, 6)) * np.arange(1, 7)
    model = fit_whitening(vectors(spark, rows.tolist(), partitions=8), components=2)
    assert model.explained == pytest.approx(whiten_with_numpy(rows, 2)[1], rel=1e-12)
