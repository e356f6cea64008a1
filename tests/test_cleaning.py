"""Tests for cleaning operators on tables other than exams, and for the jobs' output files."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.operators import charts, cleaning, correlation, levels, profiling
from riskloom.operators.distributions import Distribution
from riskloom.operators.frames import (
    numeric_columns,
    repeat_rows,
    create_small_df,
    text_columns,
)
from riskloom.plans.clean import clean_files
from riskloom.plans.explore import explore_table
from riskloom.plans.ingest import ingest_files
from riskloom.queries import cleaning_sql
from riskloom.queries.cleaning import clean_exam_table, dummy_encode
from riskloom.schema import DOCUMENTED_LEVELS, CONTINUOUS_FEATURES, RAW_COLUMNS
from riskloom.sources.sinks import write_csv
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    read_json_folder,
    read_pandas,
    collect_sorted_rows,
    run_sql,
)

# Synthetic cases: exact duplicate, grade-only difference, missing values, blank line, extra field.
RAW_CSV_LINES = [
    "61,1,4,140,250,0,2,120,1,2.0,2,1,7,1",
    "61,1,4,140,250,0,2,120,1,2.0,2,1,7,1",
    "61,1,4,140,250,0,2,120,1,2.0,2,1,7,2",
    "44,0,2,118,190,0,0,175,0,0.0,1,?,?,0",
    "52,0,3,125,220,1,1,160,0,0.4,1,0,3,0",
    "  ",
    "52,0,3,125,220,1,1,160,0,0.4,1,0,3,0,",
]


def column(spark, values, data_type="DOUBLE"):
    return create_small_df(spark, [(value,) for value in values], f"x {data_type}")


def collect_first_column(df):
    return [row[0] for row in df.collect()]


@pytest.fixture
def raw_dir(tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "first.csv").write_text("\n".join(RAW_CSV_LINES[:3]) + "\n")
    (folder / "second.csv").write_text("\r\n".join(RAW_CSV_LINES[3:]))
    return str(folder)


def test_coerce_numeric_accepts_only_decimal_numbers(spark):
    df = column(
        spark, [" 1.5 ", "?", "NA", "abc", "NaN", "1d", "", "1e999", "1\n"], "STRING"
    )
    assert (
        collect_first_column(cleaning.coerce_numeric(df, ["x"])) == [1.5] + [None] * 8
    )


def test_missing_grade_gets_negative_label(spark):
    df = column(spark, [0.0, 1.0, 4.0, None, float("nan")])
    assert collect_first_column(cleaning.with_label(df, "x").select("label")) == [
        0,
        1,
        1,
        0,
        0,
    ]


def test_mode_imputation_breaks_ties_by_smallest_value(spark):
    assert cleaning.compute_fill_values(
        column(spark, [7.0, 7.0, 3.0, 3.0, None]), modes=["x"]
    ) == {"x": 3}
    text_df = column(spark, ["z", "z", "it's ${x}\\", "it's ${x}\\", None], "STRING")
    imputed_df = cleaning.fill_missing(
        text_df, cleaning.compute_fill_values(text_df, modes=["x"])
    )
    assert collect_first_column(imputed_df)[-1] == "it's ${x}\\"


def test_dummy_encode_sorts_levels_numerically_and_drops_first(spark):
    codes_df = column(spark, [10.0, 2.5, 1.0, None])
    encoded_df = cleaning.dummy_encode(codes_df, levels.sorted_levels(codes_df, ["x"]))
    assert encoded_df.columns == ["x_2.5", "x_10"]
    assert [tuple(row) for row in encoded_df.collect()] == [
        (0, 1),
        (1, 0),
        (0, 0),
        (0, 0),
    ]


def test_dummy_encode_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="share their names"):
        cleaning.dummy_encode(spark.sql("SELECT 1 AS x, 1 AS x_2"), {"x": [1, 2]})


def test_dummy_encode_handles_thousands_of_undocumented_codes(spark, stray_codes_dir):
    expected = run_sql(cleaning_sql.ACTIVE_INDICATORS, stray_codes_dir)
    assert expected["n_indicators"][0].as_py() > 5000
    assert_same_rows(dummy_encode(spark, stray_codes_dir), expected)


def test_row_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(70_000).selectExpr(
        "IF(id < 3, 1, NULL) AS a", "IF(id < 3, NULL, 1) AS b"
    )
    keyed_df = cleaning.with_row_key(df, "key")
    assert keyed_df.select("key").distinct().count() == keyed_df.count() == 70_000
    assert keyed_df.exceptAll(cleaning.with_row_key(df.repartition(3), "key")).isEmpty()


@pytest.mark.parametrize("wild", [1e11, 1e30])
def test_extreme_outlier_does_not_overflow_density_curve(spark, wild):
    df = spark.range(1000).selectExpr(f"IF(id = 0, {wild}D, id % 100) AS x")
    curve = charts.density_curves(Distribution.of_columns(df, ["x"])).toPandas()
    quartiles = df.toPandas().x.quantile([0.25, 0.75])
    assert sorted(curve.point_no) == list(range(200))
    bin_width = 2 * np.ptp(quartiles) / 1000 ** (1 / 3)
    np.testing.assert_allclose(
        curve.curve_count, curve.density * 1000 * bin_width, atol=1e-5
    )


def test_millions_of_histogram_bins_are_distributed_across_partitions(spark):
    df = spark.range(1000).selectExpr("IF(id = 0, 3e7, id % 100) AS x")
    bins_df = charts.histograms(Distribution.of_columns(df, ["x"]))
    stats = bins_df.selectExpr(
        "count(*)", "max(bin) + 1", "sum(n_values)", "max(right_edge)"
    ).first()
    assert stats[0] == stats[1] > 2_900_000 and stats[2:] == (1000, pytest.approx(3e7))
    repeated_df = repeat_rows(spark.sql("SELECT 3000000 AS times"), "times", "number")
    partition_counts = repeated_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 1_000_000


def test_one_hot_indices_handles_high_cardinality(spark):
    train_df = spark.range(10_000).selectExpr("format_string('%05d', id) AS x")
    records_df = create_small_df(
        spark, [(1, "09999"), (2, None), (3, "new")], "id INT, x STRING"
    )
    indices_df = levels.one_hot_indices(train_df, records_df, "id", ["x"]).drop(
        "feature"
    )
    assert collect_sorted_rows(indices_df) == [
        (1, 10_000, 10_000),
        (2, 10_000, 1),
        (3, 10_000, 0),
    ]


def test_operators_support_special_column_names_and_mixed_numeric_types(spark):
    df = spark.sql(
        """SELECT id AS `row id`, CAST(id * 2 + 1 AS DECIMAL(5, 1)) AS `a.b`, int(id) AS `it's`,
                  'x' AS note, true AS flag, DATE '2025-01-01' AS day FROM range(2)"""
    )
    value_cols = ["a.b", "it's"]
    assert (numeric_columns(df), text_columns(df)) == (
        ["row id", *value_cols],
        ["note", "flag"],
    )
    scaled_df = cleaning.standardize(cleaning.cap_outliers(df, value_cols), value_cols)
    assert [row[:3] for row in collect_sorted_rows(scaled_df)] == [
        (0, -1, -1),
        (1, 1, 1),
    ]
    assert cleaning.drop_duplicate_rows(df, value_cols, "row id").count() == 2
    assert profiling.outliers(df, "row id", value_cols).isEmpty()
    assert collect_first_column(profiling.column_overview(df)) == df.columns
    corr_df = correlation.correlation_matrix(df, value_cols)
    assert collect_first_column(corr_df.select("r")) == pytest.approx([1] * 4)


def test_correlation_is_numerically_stable_across_partitions_with_large_offsets(spark):
    df = spark.range(50_000, numPartitions=3).selectExpr(
        "1e9 + id % 7 + id / 9000 AS a",
        "IF(id % 5 = 0, NULL, id % 7 - id % 3) AS b",
        "IF(id % 5 = 0, 1e12, 0.1D) AS c",
    )
    actual = correlation.correlation_matrix(df, df.columns).toPandas()
    actual = actual.pivot(index="column_a", columns="column_b", values="r")
    centred = df.toPandas() - [1e9, 0, 0]
    pd.testing.assert_frame_equal(
        actual, centred.corr(), check_names=False, rtol=0, atol=1e-7
    )


def test_clean_exam_table_matches_pandas_using_observed_levels(spark, data_dir):
    exams = (
        read_pandas(data_dir, "exams")
        .set_index("exam_id")
        .sort_index()[list(RAW_COLUMNS)]
    )
    exams = exams.fillna({"ca": exams.ca.median(), "thal": exams.thal.mode().min()})
    exams = exams[~exams.duplicated()]
    actual = (
        clean_exam_table(spark, data_dir).toPandas().set_index("exam_id").sort_index()
    )
    assert (
        actual.index.equals(exams.index) and (actual.target == (exams.target > 0)).all()
    )

    for name in DOCUMENTED_LEVELS:
        indicators = actual.filter(regex=f"^{name}_")
        encoded_levels = np.sort(exams[name].dropna().unique())[1:]
        assert [
            float(column.split("_")[1]) for column in indicators
        ] == encoded_levels.tolist()
        np.testing.assert_array_equal(
            indicators, exams[[name]].to_numpy() == encoded_levels
        )
    for name in set(CONTINUOUS_FEATURES) & set(exams.dropna(axis=1, how="all")):
        q1, q3 = exams[name].quantile([0.25, 0.75])
        capped = exams[name].clip(2.5 * q1 - 1.5 * q3, 2.5 * q3 - 1.5 * q1)
        scale = capped.std(ddof=0) if q3 > q1 else 1
        np.testing.assert_allclose(
            actual[name], (capped - capped.mean()) / scale, atol=1e-9
        )


def test_ingest_quarantines_lines_with_extra_fields_and_is_idempotent(
    spark, raw_dir, tmp_path
):
    for _ in range(2):
        exams_df = ingest_files(spark, raw_dir, f"{tmp_path}/out")
    assert exams_df.count() == 5
    (quarantined,) = spark.read.parquet(
        f"{tmp_path}/out/lines/kind=quarantined"
    ).collect()
    assert quarantined.line == RAW_CSV_LINES[-1] and quarantined.source_file.endswith(
        "second.csv"
    )


def test_clean_and_explore_jobs_write_expected_outputs(spark, raw_dir, tmp_path):
    for _ in range(2):
        documented_levels_df = clean_files(spark, raw_dir, f"{tmp_path}/out")
    cleaned = read_csv_folder(tmp_path / "out/cleaned")
    assert cleaned.shape == (4, 16) and cleaned.notna().all(axis=None)
    assert list(cleaned)[10:] == [
        "cp_3",
        "cp_4",
        "restecg_1",
        "restecg_2",
        "slope_2",
        "thal_7",
    ]
    assert sorted(collect_first_column(documented_levels_df.select("cp_2"))) == [
        0,
        0,
        0,
        1,
    ]
    assert sorted(cleaned.target) == [0, 0, 1, 1]
    (audit,) = read_json_folder(tmp_path / "out/audit")
    assert audit == {
        **{"lines_read": 7, "lines_blank": 1, "lines_quarantined": 1, "rows_before": 5},
        **{"ca_filled": 1, "thal_filled": 1, "duplicates_removed": 1, "rows_after": 4},
        **{"nulls_left": 0, "passed": True, "columns_before": 14, "columns_after": 16},
    }

    write_csv(documented_levels_df, f"{tmp_path}/documented")
    explore_table(spark, f"{tmp_path}/documented", f"{tmp_path}/reports")
    reports = {
        path.name: read_csv_folder(path) for path in (tmp_path / "reports").iterdir()
    }
    assert len(reports) == 13 and not any(report.empty for report in reports.values())
    assert reports["shape"].values.tolist() == [[4, 19]]
    assert reports["class_counts"].n.tolist() == [2, 2]
    assert len(reports["correlation_matrix"]) == 19 * 19
    assert reports["histograms"].groupby("feature").n_values.sum().tolist() == [4] * 18
    assert (len(reports["boxes"]), len(reports["boxes_by_class"])) == (18, 10)
    assert reports["pairs_by_class"].n.sum() == 6 * 4
