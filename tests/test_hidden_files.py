"""Tests that hidden files, which Spark skips, are reported even if added after a stream starts."""

import threading
import warnings

import pytest

from speechlog.sources.folders import watch_event_lines
from speechlog.streaming.intake import start_event_landing
from speechlog.streaming.runner import RunOptions
from tests.support import write_files


def test_running_job_warns_about_new_hidden_file(spark, tmp_path):
    input_dir = tmp_path / "event files"
    lines_df = watch_event_lines(
        spark, write_files(input_dir, {"a.json": '{"request_id": "a"}'})
    )
    job = start_event_landing(
        lines_df, str(tmp_path / "out"), RunOptions(hidden_check_seconds=1)
    )
    write_files(input_dir, {"_later.json": "{}"})
    timeout_timer = threading.Timer(60, job.stop)
    timeout_timer.start()
    try:
        with warnings.catch_warnings(), pytest.raises(
            UserWarning, match="files/_later.json"
        ):
            warnings.filterwarnings("error", "1 hidden files")
            job.wait()
    finally:
        timeout_timer.cancel()
    assert not any(query.isActive for query in job.queries)
