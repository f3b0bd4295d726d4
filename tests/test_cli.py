import pytest

from reelbase.cli import main
from reelbase.registry import JOBS
from reelbase.storage.warehouse import Warehouse
from tests.compare import collect_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_filter_options_are_passed_to_job(spark, example_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    filter_args = ["--min-rating", "8.5", "--genres", "Music"]
    main(["overview_kpis", example_dir, *filter_args, "--output", output_dir])
    assert collect_rows(spark.read.parquet(output_dir)) == [(1, 9.0, 50, 0)]


def test_job_writes_to_specified_warehouse(spark, example_dir, store, capsys):
    main(["actors_page", example_dir, "--warehouse", store])
    assert "Sam" in capsys.readouterr().out
    assert "actors_page/summary" in Warehouse(spark, store)
