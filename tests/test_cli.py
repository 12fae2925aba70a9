"""Test the CLI commands that take an empty directory through to a published dashboard."""

import json

import pytest
from salesmart.cli import main
from salesmart.sources import tables
from salesmart.streaming.quality import QUALITY_SCORES


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


@pytest.mark.usefixtures("spark")
def test_ingest_exits_with_error_when_source_fails(tmp_path):
    # Simulate a corrupt source file.
    (tmp_path / "price_payloads.parquet").write_text("this is not Parquet")
    with pytest.raises(SystemExit, match="Prices: "):
        main(
            [
                "ingest",
                "--landing",
                str(tmp_path),
                "--warehouse",
                str(tmp_path / "mart"),
            ]
        )
