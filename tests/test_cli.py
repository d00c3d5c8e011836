"""Tests for CLI argument validation and the job lists in the CLI and README."""

from pathlib import Path

import pandas as pd
import pytest

from foldsmith.cli import find_jobs, main


def test_all_jobs_are_listed_and_documented(capsys):
    main([])
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert listed_jobs == sorted(find_jobs())
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    "arguments",
    [
        ["unknown", "data"],
        ["label_balance"],
        ["label_balance", "data", "--output-dir", "x"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
