"""Result folders, the study and chart jobs, and format handling."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from duoscore.plans import catalog, reports, study
from duoscore.schema import RESULT_SCHEMAS
from duoscore.sources.listings import listings, load
from duoscore.sources.paths import fresh_dir
from duoscore.sources.results import read_result, read_table, write_result


def test_unknown_format_is_rejected_before_reading(spark):
    for fmt in ("CSV", "Parquet", "json", ""):
        with pytest.raises(ValueError):
            load(spark, "/nonexistent/path", fmt)


def test_existing_destination_fails_and_is_left_unchanged(spark, sf001):
    df = study.scores_over_time(listings(spark, sf001))
    path = fresh_dir(spark, "exists")
    n = write_result(df, path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        write_result(df, path)
    assert sorted(os.listdir(path)) == before
    assert spark.read.parquet(path).count() == n


def test_csv_roundtrip_trims_text_and_keeps_numbers(spark, sf001):
    src = study.top_developers_meta(listings(spark, sf001))
    path = fresh_dir(spark, "dev-csv")
    n = write_result(src, path, "csv")
    back = read_table(spark, path, RESULT_SCHEMAS["3_top_developers_meta"], "csv")
    assert back.count() == n == src.count()
    want = sorted(((r[0].strip() or None) if r[0] is not None else None, r[1], r[2], r[3]) for r in src.collect())
    got = sorted(tuple(r) for r in back.collect())
    assert [r[1:] for r in sorted(want, key=str)] == [r[1:] for r in sorted(got, key=str)]
    assert sorted(r[0] or "" for r in want) == sorted(r[0] or "" for r in got)


def test_chart_table_positions_and_labels(spark, sf001):
    charts = catalog.chart_datasets(spark, sf001).collect()
    by_chart: dict[str, list] = {}
    for r in charts:
        by_chart.setdefault(r.chart, []).append(r)
    assert set(by_chart) == set(reports.CHARTS)
    for chart, rows in by_chart.items():
        positions = [r.position for r in rows]
        assert positions == list(range(1, len(rows) + 1))
        if reports.CHARTS[chart][3] == "top":
            assert len(rows) <= 15
            values = [r.value for r in rows]
            assert values == sorted(values, reverse=True)
        for r in rows:
            assert r.label is None or r.label == r.label.strip()


def test_parquet_roundtrip_is_exact(spark, sf001):
    original = sorted((tuple(r) for r in study.polarizing_games(listings(spark, sf001)).collect()), key=repr)
    back = sorted((tuple(r) for r in catalog.parquet_roundtrip(spark, sf001).collect()), key=repr)
    assert back == original


def test_csv_text_layout(spark):
    import glob

    rows = [(" RPG", 90.0, 1), ("RPG", 80.5, 2), ("A,B", 70.25, 3), ("", 60.0, 4), (None, None, 5), ('say "hi"', 1e-3, 6)]
    df = spark.createDataFrame(rows, "genre string, avg double, n bigint").orderBy(F.desc_nulls_last("avg"))
    path = fresh_dir(spark, "layout")
    assert write_result(df, path, "csv") == 6
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{path}/part-*")))
    lines = text.splitlines()
    assert lines[0] == "genre,avg,n"
    assert lines[1:] == [
        "RPG,90.0,1",
        "RPG,80.5,2",
        '"A,B",70.25,3',
        '"",60.0,4',
        '"say ""hi""",0.001,6',
        ",,5",
    ]
    back = read_table(spark, path, df.schema, "csv").collect()
    assert [tuple(r) for r in back] == [
        ("RPG", 90.0, 1), ("RPG", 80.5, 2), ("A,B", 70.25, 3), (None, 60.0, 4), ('say "hi"', 1e-3, 6), (None, None, 5)
    ]


def test_column_profile_of_an_empty_table_has_every_column(spark):
    from duoscore.plans.quality import listing_column_profile
    from duoscore.schema import LISTING_COLUMNS, LISTING_SCHEMA

    rows = listing_column_profile(spark.createDataFrame([], LISTING_SCHEMA)).collect()
    assert [r.column_name for r in rows] == LISTING_COLUMNS
    assert all(r.total_rows == 0 and r.null_count == 0 and r.distinct_count == 0 for r in rows)
    assert rows[0].empty_count == 0 and rows[8].empty_count is None


def rows_in_part_order(spark, path, schema, fmt):
    """The rows of a written folder, reading its part files one by one in part-name order."""
    import glob

    out = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        out += [tuple(r) for r in read_table(spark, part, schema, fmt).collect()]
    return out


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_multi_part_results_keep_their_order_across_parts(spark, sf001, fmt):
    import glob

    from compare import normalized

    src = study.polarizing_games(listings(spark, sf001))
    # Force several part files; the range shuffle keeps the stated global order.
    multi = src.repartitionByRange(4, F.desc("polarization"), F.asc("game"))
    path = fresh_dir(spark, f"multi-{fmt}")
    n = write_result(multi.sortWithinPartitions(F.desc("polarization"), F.asc("game")), path, fmt)
    assert len(glob.glob(f"{path}/part-*")) > 1
    schema = RESULT_SCHEMAS["6_polarizing_games"]
    root, name = path.rsplit("/", 1)
    assert read_result(spark, root, name, schema, fmt).count() == n == src.count()
    in_order = rows_in_part_order(spark, path, schema, fmt)
    assert [r[5] for r in normalized(in_order)] == [r[5] for r in normalized([tuple(r) for r in src.collect()])]
