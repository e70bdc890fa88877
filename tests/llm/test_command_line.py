"""Tests for the corpus jobs' command-line interface."""

from pathlib import Path

from aerotally.llm.__main__ import main
from aerotally.llm.jobs import JOBS
from aerotally.llm.token_files import read_token_files


def test_cli_passes_options_to_job(spark, small, tmp_path):
    token_dir = str(tmp_path / "files")
    output_dir = str(tmp_path / "output")
    main(["coded_documents", small, "--folder", token_dir, "--output", output_dir])
    assert (
        read_token_files(spark, token_dir).count()
        == spark.read.parquet(output_dir).count()
        > 0
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert [job.__name__ for job in JOBS if f"`{job.__name__}`" not in readme] == []
