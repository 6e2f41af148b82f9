import pytest

from flowwarden import cli
from tests.builders import read_stored_rows

AVAILABLE_NOW_ARGS = ["--trigger", "available-now"]


def run(*args) -> None:
    cli.main(list(map(str, args)))


def test_plan_and_sql_commands_print_or_write_results(
    spark, small_data_dir, tmp_path, capsys
):
    run("plan", "flows.cleaning_funnel", small_data_dir)
    assert "zero_endpoints" in capsys.readouterr().out
    flows_path = f"{small_data_dir}/labelled_flows.parquet"
    query = "SELECT count(*) n FROM {flows}"
    run("sql", flows_path, query, "--format", "parquet", "--output", tmp_path / "n")
    count = spark.read.parquet(str(tmp_path / "n")).first().n
    assert count == len(read_stored_rows(small_data_dir, "labelled_flows"))


def test_tune_ranks_every_hyperparameter_combination(spark, small_data_dir, tmp_path):
    flows_path = f"{small_data_dir}/labelled_flows.parquet"
    grid_args = ["--depths", 1, 4, "--trees", 3]
    run(
        "tune",
        flows_path,
        "--format=parquet",
        *grid_args,
        "--output",
        tmp_path / "ranks",
    )
    assert spark.read.parquet(str(tmp_path / "ranks")).count() == 2


def test_detect_requires_brokers_or_topic_dir(capsys):
    with pytest.raises(SystemExit):
        run("detect", "bundle", "out")
    assert "--brokers --topic-dir" in capsys.readouterr().err
