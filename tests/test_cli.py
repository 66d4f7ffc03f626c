"""End-to-end CLI tests, from argument parsing to written output."""

import pytest

from speechlog import cli
from speechlog.sources.tables import AppendTable, SnapshotTable
from tests.support import rows, write_files


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"speechlog {command}" in capsys.readouterr().out


def test_lists_queries_and_writes_query_output(spark, data_root, tmp_path, capsys):
    cli.main(["list"])
    assert "top_words" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "--name=top_words",
            f"--data={data_root}/sf0.001",
            f"--output={tmp_path}",
        ]
    )
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 10


def test_job_uses_engine_and_provider_options(spark, data_root, tmp_path):
    cli.main(
        [
            "synthesize",
            f"--requests={data_root}/sf0.001/speech_requests.parquet",
            f"--styles={data_root}/sf0.001/emotion_styles.parquet",
            f"--output={tmp_path}",
            "--engine=speechlog.engines:hosted_stand_in",
            "--provider=Rehearsal",
        ]
    )
    successful_df = (
        AppendTable(spark, str(tmp_path / "responses")).read().filter("success")
    )
    assert rows(successful_df.select("provider").distinct()) == [("Rehearsal",)]


def test_trained_model_scores_new_requests(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    model_arg = f"--model={tmp_path}/model"
    cli.main(
        ["train-emotion-model", f"--events={data_dir}/speech_events.parquet", model_arg]
    )
    queue = f"{data_dir}/speech_requests.parquet"
    cli.main(
        [
            "suggest-emotion",
            f"--requests={queue}",
            model_arg,
            f"--output={tmp_path}/out",
        ]
    )
    predictions_df = (
        SnapshotTable(spark, f"{tmp_path}/out").read().dropna(subset="suggested")
    )
    assert predictions_df.count() == spark.read.parquet(queue).count()


def test_stream_drains_to_selected_sink(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "files", {"a": '{"timestamp": 1}', "b": '{"timestamp": 2}'}
    )
    output = tmp_path / "out"
    io_args = [
        f"--events={input_dir}",
        f"--output={output}",
        "--watch=maxFilesPerTrigger=1",
    ]
    cli.main(["stream-minute-counts", *io_args, "--sink=table", "--drain"])
    counts = SnapshotTable(spark, str(output / "count"))
    assert rows(counts.read(), "count") == [(2,)] and sorted(counts.commits) == [0, 1]


def test_parses_argument_files_and_numeric_options(tmp_path):
    write_files(tmp_path, {"addresses": "192.0.2.1\n192.0.2.2\n"})
    parse = cli.build_parser().parse_args
    erase_args = ["erase-clients", "--data=in", "--output=out", "--addresses"]
    assert parse([*erase_args, f"@{tmp_path}/addresses"]).addresses == [
        "192.0.2.1",
        "192.0.2.2",
    ]
    assert (
        parse(["stream-rate-alerts", "--calls=in", "--output=out", "--limit=3"]).limit
        == 3
    )
