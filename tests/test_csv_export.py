import csv
import random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from costward import commands
from costward.operators.cleaning import MissingColumnsError, clean_for_analysis
from costward.plans.exploration import run_clean_export
from costward.schema import CORE_COLUMNS, NAME, NPI, OUTLIER
from costward.sources import csv_files
from costward.sources.csv_files import read_csv, write_csv
from costward.workspace import create_local_df
from tests import awkward
from tests.builders import (
    HEADER,
    column,
    make_csv_line,
    make_df,
    make_provider,
    write_file,
)
from tests.comparison import assert_same_rows


@given(
    st.lists(st.text('",\\\n\r\t #aé\0\ufeff', min_size=1, max_size=6), min_size=300)
)
@example(['"', '""', "\r", "a\rb", "a\r\nb", "\n", " ", "\\", '\\"', "NA", "null", "#"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, texts):
    rows = [(text, str(i), text) for i, text in enumerate(texts)]
    write_csv(
        create_local_df(spark, rows, "first string, number string, last string"),
        str(tmp_path),
    )
    assert_same_rows(read_csv(spark, str(tmp_path)).collect(), rows)


def test_read_csv_selects_columns_by_name_and_infers_types(spark, tmp_path):
    write_file(tmp_path / "a.csv", "Id,Note,Paid", '1,"x ""y"", z",2.5')
    df = read_csv(spark, str(tmp_path), ["PAID", "id"], infer_types=True)
    assert df.dtypes == [("paid", "double"), ("id", "int")]
    assert tuple(df.first()) == (2.5, 1)


def test_read_csv_rejects_mismatched_column_order(spark, tmp_path):
    write_file(tmp_path / "a.csv", "id,paid", "1,20")
    write_file(tmp_path / "b.csv", "paid,id", "30,2")
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path)).collect()


def test_export_contains_cleaned_rows(spark, tmp_path):
    raw_df = make_df(spark, awkward.providers())
    write_csv(raw_df.select(*reversed(raw_df.columns)), f"{tmp_path}/source")
    exported_df = run_clean_export(spark, f"{tmp_path}/source", f"{tmp_path}/export")
    assert_same_rows(exported_df.collect(), clean_for_analysis(raw_df).collect())
    for part_path in (tmp_path / "export").glob("part-*.csv"):
        with part_path.open(newline="", encoding="utf-8") as file:
            assert next(csv.reader(file)) == [*CORE_COLUMNS, OUTLIER]


def test_export_is_overwritten_only_on_success(spark, tmp_path):
    source_path = tmp_path / "source.csv"
    export_path = f"{tmp_path}/export"
    for npi in (1, 2):
        write_file(source_path, HEADER, make_csv_line(npi=npi))
        assert column(
            run_clean_export(spark, str(source_path), export_path, multiline=False), NPI
        ) == [npi]
    write_file(source_path, ",".join(CORE_COLUMNS[1:]), make_csv_line(CORE_COLUMNS[1:]))
    with pytest.raises(MissingColumnsError):
        run_clean_export(spark, str(source_path), export_path)
    assert column(read_csv(spark, export_path), NPI) == ["2"]


@pytest.fixture
def small_blocks(setting):
    setting("spark.sql.files.maxPartitionBytes", "1500")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "17")


def write_rows(path, rows, line_end="\n"):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(
    spark, tmp_path, small_blocks, line_end
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('",\\\n\r #aé', k=rng.randint(1, 9))) for _ in range(600)
    ]
    # These quoted multiline values exceed the block size, so they always cross a block boundary.
    texts += ["plain\n" * 700, '"\n,"' * 700]
    rows = [(text, i, text[::-1]) for i, text in enumerate(texts)]
    write_rows(tmp_path / "a.csv", [("First", "Number", "La\nst"), *rows], line_end)
    df = read_csv(spark, str(tmp_path), infer_types=True)
    assert df.dtypes == [("first", "string"), ("number", "int"), ("la\nst", "string")]
    assert_same_rows(df.collect(), rows)
    assert df.select(F.spark_partition_id()).distinct().count() > 2


def test_header_is_detected_and_validated_beyond_first_block(
    spark, tmp_path, small_blocks
):
    long_name = '"' + "name\n" * 700 + '"'
    write_file(tmp_path / "a.csv", f"{long_name},Paid", *["1,20"] * 1_000)
    write_file(tmp_path / "b.csv", *[""] * 4_000, f'{long_name},"PAID"', "2,30")
    expected = [("1", "20")] * 1_000 + [("2", "30")]
    assert_same_rows(read_csv(spark, str(tmp_path)).collect(), expected)
    write_file(tmp_path / "c.csv", *[""] * 6_000, f"{long_name},charged", "3,40")
    with pytest.raises(ValueError, match="headers"):
        read_csv(spark, str(tmp_path))


def test_read_csv_rejects_split_files_with_mismatched_headers(
    spark, tmp_path, small_blocks
):
    write_file(tmp_path / "a.csv", "id,paid", *["1,20"] * 1_000)
    write_file(tmp_path / "b.csv", "paid,id", "30,2")
    with pytest.raises(ValueError, match="headers"):
        read_csv(spark, str(tmp_path))


def test_load_and_export_split_large_file(spark, tmp_path, setting, monkeypatch):
    setting("spark.sql.files.maxPartitionBytes", "20000")
    names = [f'Clinic\n"{i:03}"' + "\n" * 50 for i in range(400)]
    rows = [[make_provider(name=name)[key] for key in CORE_COLUMNS] for name in names]
    source_path = tmp_path / "a source.csv"
    split_calls = []
    write_rows(source_path, [CORE_COLUMNS, *rows])
    original_csv_records = csv_files.csv_records
    monkeypatch.setattr(
        csv_files,
        "csv_records",
        lambda text: split_calls.append(text) or original_csv_records(text),
    )

    assert (
        column(run_clean_export(spark, str(source_path), f"{tmp_path}/export"), NAME)
        == names
    )
    split_calls.clear()
    commands.load(
        spark, "test", "split", "raw", f"{tmp_path}/out", 0, str(source_path), "csv"
    )
    assert column(spark.read.parquet(f"{tmp_path}/out"), NAME) == names and split_calls
