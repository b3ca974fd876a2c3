import pytest

from costward import commands
from costward.cli import main
from costward.schema import NPI
from costward.sources.csv_files import read_csv
from tests.builders import (
    HEADER,
    column,
    make_csv_line,
    make_lines,
    make_provider,
    make_revision,
    make_upload,
    write_dataset,
    write_file,
)


def run(command, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([command, *flags])


@pytest.mark.parametrize("command", commands.ALL, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "usage: costward" in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, small_dataset, tmp_path, capsys):
    run("list")
    assert "null_counts" in capsys.readouterr().out
    run("query", name="null_counts", data=small_dataset, output=tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 13


def test_load_report_and_extract(spark, tmp_path, capsys):
    source_dir = tmp_path / "raw"
    processed_dir = tmp_path / "processed"
    write_file(
        source_dir / "a.csv",
        HEADER,
        make_csv_line(npi=1, payment=600.0),
        make_csv_line(name='A "B", C'),
    )
    options = {"job_name": "nightly", "database": "cli_source", "table": "raw"}
    run(
        "load",
        **options,
        source=source_dir,
        source_format="csv",
        output=processed_dir,
        threshold=500,
    )
    run("report", processed=processed_dir)
    assert "700.00" in capsys.readouterr().out
    run("extract", processed=processed_dir, state="CA", output=tmp_path / "extract")
    assert column(read_csv(spark, f"{tmp_path}/extract"), NPI) == ["1"]


def test_profile_prints_csv_statistics(spark, tmp_path, capsys):
    write_file(
        tmp_path / "a.csv",
        HEADER,
        *(make_csv_line(payment=payment) for payment in (1, 2, 3, 100)),
    )
    run("profile", source=tmp_path / "a.csv")
    stdout = capsys.readouterr().out
    assert "$97.09" in stdout and "$26.50" in stdout


def test_merge_revisions_and_publish(spark, tmp_path):
    revisions = [make_revision(1, 0, npi=2)]
    write_dataset(
        tmp_path, provider_raw=[make_provider(npi=1)], provider_revisions=revisions
    )
    processed_dir = tmp_path / "processed"
    run("load-revisable", data=tmp_path, processed=processed_dir)
    run("merge-revisions", data=tmp_path, processed=processed_dir)
    run(
        "publish",
        processed=processed_dir,
        database="cli_warehouse",
        location=tmp_path / "warehouse",
    )
    assert column(spark.table("cli_warehouse.dim_provider"), NPI) == [1, 2]


@pytest.mark.parametrize(
    "command, source, target, stored_rows",
    [
        ("validate", "landing", "output", 1),
        ("reload", "landing", "output", 1),
        ("quarantine-lines", "landing", "quarantine", 2),
        ("check-quality", "data", "quarantine", 1),
        ("cube", "data", "output", 8),
    ],
)
def test_job_writes_output_table(spark, tmp_path, command, source, target, stored_rows):
    write_dataset(
        tmp_path,
        provider_raw=[make_provider(npi=None)],
        landing_files=[make_upload(1, "a.csv")],
        landing_lines=make_lines(1, HEADER, make_csv_line(), "cut", "off"),
    )
    run(command, **{source: tmp_path, target: tmp_path / "stored"})
    assert spark.read.parquet(f"{tmp_path}/stored").count() == stored_rows


def test_ingest_compact_and_repair(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    processed_dir = tmp_path / "processed"
    write_file(landing_dir / "a.csv", HEADER, make_csv_line(), make_csv_line())
    run(
        "ingest",
        landing=landing_dir,
        output=processed_dir,
        progress=tmp_path / "progress",
    )
    run("compact", processed=processed_dir)
    run("repair", processed=processed_dir)
    assert spark.read.parquet(str(processed_dir)).count() == 1


def test_failed_run_exits_with_error(spark, tmp_path):
    write_file(tmp_path / "landing/main/a.txt", HEADER, make_csv_line())
    with pytest.raises(SystemExit, match="1 of the runs failed"):
        run("checked-load", landing=tmp_path / "landing", output=tmp_path / "output")
