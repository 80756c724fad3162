"""CSV round trip, export selection and the versioned store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.sources.csv_io import read_csv, read_typed_csv, write_csv
from starmart.sources.landing import choose_export, folders_without_csv, select_sources
from starmart.sources.schemas import SOURCE_FILES_SCHEMA, SURVEY_SCHEMA
from starmart.sources.store import read_tables, write_tables


def _row(rid, text, comp=1.5):
    ts = dt.datetime(2026, 5, 6, 1, 2, 3, 456789)
    return (rid, ts, text, "NA", None, "", " NA", "2.5", "a,b", "x\ny", "t\tz", "Côte d'Aurène", "EUR", comp, comp, text, None, "")


def test_csv_round_trip_keeps_awkward_text(spark):
    # Invented values exercising quotes, separators, line breaks and tokens.
    rows = [
        _row(1, 'say "hi", ok'),
        _row(2, "line one\nline two\r\nline three"),
        _row(3, "  padded  "),
        _row(4, "N/A", comp=51234.125),
        _row(5, None, comp=None),
        _row(5, None, comp=None),
    ]
    df = spark.createDataFrame(rows, SURVEY_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="starmart-csv-"), "out")
    write_csv(df.repartition(3), path)
    raw = read_csv(spark, path, SURVEY_SCHEMA)
    assert sorted(raw.collect(), key=str) != []
    back = read_typed_csv(spark, path, SURVEY_SCHEMA)
    from starmart.sources.tables import null_missing_text

    want = null_missing_text(df)
    assert back.count() == 6
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    texts = {r.ResponseId: r.MainBranch for r in back.collect()}
    assert texts[1] == 'say "hi", ok'
    assert texts[2] == "line one\nline two\r\nline three"
    assert texts[3] == "  padded  "
    assert texts[4] is None


def _listing(spark, rows):
    return spark.createDataFrame(
        [(i, f, n, s, dt.datetime(2026, 1, 1)) for i, (f, n, s) in enumerate(rows)], SOURCE_FILES_SCHEMA
    )


def test_selection_prefers_keyword_then_size_then_name(spark):
    listing = _listing(
        spark,
        [
            ("/l/a", "small_PUBLIC.csv", 10),
            ("/l/a", "big.csv", 900),
            ("/l/b", "x.csv", 50),
            ("/l/b", "y.csv", 50),
            ("/l/b", "z.CSV", 999),
            ("/l/c", "LICENSE", 5),
            ("/l/c", "notes.md", 7),
        ],
    )
    got = {r.folder: r.file_name for r in select_sources(listing, "public").collect()}
    assert got == {"/l/a": "small_PUBLIC.csv", "/l/b": "x.csv"}
    got = {r.folder: r.file_name for r in select_sources(listing, "nothing").collect()}
    assert got["/l/a"] == "big.csv"
    assert [r.folder for r in folders_without_csv(listing).collect()] == ["/l/c"]


def test_choose_export_from_a_real_folder(spark):
    folder = tempfile.mkdtemp(prefix="starmart-landing-")
    with open(os.path.join(folder, "a_public.csv"), "w") as f:
        f.write("x\n1\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("x\n" + "1\n" * 500)
    assert choose_export(spark, folder, "public").endswith("a_public.csv")
    assert choose_export(spark, folder, "other").endswith("b.csv")
    with pytest.raises(FileNotFoundError):
        choose_export(spark, tempfile.mkdtemp(prefix="starmart-empty-"), "public")


def test_store_reads_the_newest_complete_build(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="starmart-store-"), "wh")
    write_tables(spark, {"t": spark.range(3)}, root, build_id="build-1")
    write_tables(spark, {"t": spark.range(5), "u": spark.range(1)}, root, build_id="build-2")
    tables, counts = read_tables(spark, root)
    assert counts == {"t": 5, "u": 1}
    assert tables["t"].agg(F.max("id")).collect()[0][0] == 4


def test_append_table_casts_by_name(spark):
    from pyspark.sql import types as T

    from starmart.sources.store import append_table

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    path = os.path.join(tempfile.mkdtemp(prefix="starmart-append-"), "t")
    append_table(spark.createDataFrame([("x", 1, "extra")], "b string, a int, c string"), path, schema)
    append_table(spark.createDataFrame([("y", 2)], "b string, a int"), path, schema)
    back = spark.read.parquet(path)
    assert back.schema == schema
    assert sorted(tuple(r) for r in back.collect()) == [(1, "x"), (2, "y")]


def test_parameterised_sql_over_the_warehouse(spark, sf0001):
    from starmart.plans.views import warehouse_sql
    from starmart.plans.warehouse import warehouse_for

    wh = warehouse_for(spark, sf0001)
    text = "SELECT country_name, count(*) AS n FROM v_fact_geo GROUP BY country_name HAVING count(*) >= :thr"
    low = warehouse_sql(wh, text, thr=1).count()
    high = warehouse_sql(wh, text, thr=30).count()
    assert low >= high > 0


def test_scan_export_reads_the_chosen_file_typed(spark):
    from pyspark.sql import types as T

    from starmart.sources.landing import scan_export

    folder = tempfile.mkdtemp(prefix="starmart-scan-")
    with open(os.path.join(folder, "answers_public.csv"), "w") as f:
        f.write('a,b\n1,"x, y"\n2,NA\n')
    with open(os.path.join(folder, "bigger.csv"), "w") as f:
        f.write("a,b\n" + "9,z\n" * 50)
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    rows = sorted(tuple(r) for r in scan_export(spark, folder, schema, "public").collect())
    assert rows == [(1, "x, y"), (2, None)]


def test_large_exports_are_written_as_many_files(spark, monkeypatch):
    monkeypatch.setattr("starmart.sources.csv_io.RECORDS_PER_FILE", 10)
    df = spark.range(25).select(F.col("id").alias("n"), F.lit("two\nlines").alias("text")).coalesce(1)
    for compression in ("none", "gzip"):
        path = os.path.join(tempfile.mkdtemp(prefix="starmart-csv-"), "out")
        write_csv(df, path, compression)
        back = read_csv(spark, path, df.schema)
        assert len(back.inputFiles()) == 3
        assert sorted(map(tuple, back.collect())) == [(n, "two\nlines") for n in range(25)]
