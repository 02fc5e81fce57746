"""Test the CLI using the shared test SparkSession."""

import json
import shutil

import pytest

from ludolake import presets
from ludolake.cli import main
from ludolake.jobs import JOBS
from ludolake.streaming.reviews import ReviewScores

pytestmark = pytest.mark.usefixtures("spark")


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_command_saves_job_result(spark, awkward_dir, tmp_path):
    (tmp_path / "unrelated").write_text("must stay")
    options = [
        "--data",
        awkward_dir,
        "--save",
        f"{tmp_path}/result",
        "--keep",
        str(tmp_path),
    ]

    assert main(["run", "language_bridge", *options]) == 0
    result_df, languages_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("result", "game_languages")
    )
    assert result_df.count() == languages_df.count() > 0
    assert (tmp_path / "unrelated").exists()


def test_exit_code_reflects_validation_result(spark, awkward_dir, tmp_path, capsys):
    daily_args = [
        "daily",
        "--root",
        str(tmp_path),
        "--table",
        "cli_games",
        "--run-date",
        "2025-03-27",
    ]
    validate_args = ["validate", "--results", f"{tmp_path}/results"]

    assert (
        main([*daily_args, "--recorded", f"{awkward_dir}/api_responses.parquet"]) == 0
    )
    assert main([*validate_args, "cli_games"]) == 0
    assert (
        main([*validate_args, "SELECT NULL AS appid, discount, owners FROM cli_games"])
        == 1
    )
    assert main(["describe", "cli_games"]) == 0
    assert "languagesAbbs" in capsys.readouterr().out

    assert spark.table("cli_games").count() > 0
    assert (
        main(
            ["versions", "--root", str(tmp_path), "--table", "cli_games", "--roll-back"]
        )
        == 0
    )
    assert spark.table("cli_games").count() == 0


def test_live_run_fetches_in_waves_and_reports_progress(spark, tmp_path, capsys):
    # Fake the API with a directory of response files named after their requests.
    bodies = {
        f"{presets.LISTING_QUERY}0": {appid: {"appid": appid} for appid in (1, 2, 3)}
    }
    bodies |= {
        f"{presets.DETAIL_QUERY}{appid}": {"appid": appid} for appid in (1, 2, 3)
    }
    for query, body in bodies.items():
        (tmp_path / f"api{query}").write_text(json.dumps(body))
    api_args = ["--api-url", (tmp_path / "api").as_uri()]
    run_args = ["--root", str(tmp_path / "job"), "--run-date", "2025-03-03"]

    daily_args = [
        "daily",
        *api_args,
        *run_args,
        "--table",
        "live_games",
        "--pages",
        "1",
        "--wave-requests",
        "2",
    ]
    assert main(daily_args) == 0
    assert spark.table("live_games").count() == 3
    assert main(["waves", *run_args]) == 0
    assert "|2|1|1|1|1|0|3|" in capsys.readouterr().out.replace(" ", "")
    assert main(["listing", *api_args, "--where", "page = 0"]) == 0
    assert '{"appid": 3}' in capsys.readouterr().out


def test_stream_command_processes_available_files(spark, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/game_reviews.parquet", tmp_path / "inbox")

    assert (
        main(
            [
                "stream",
                "review-scores",
                "--inbox",
                f"{tmp_path}/inbox",
                "--root",
                f"{tmp_path}/job",
            ]
        )
        == 0
    )
    assert (
        sum(
            row.reviews
            for row in ReviewScores(spark, f"{tmp_path}/job").read().collect()
        )
        == 400
    )
