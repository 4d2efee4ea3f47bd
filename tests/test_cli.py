"""The command-line jobs."""

from __future__ import annotations

import os

import pytest

from duoscore.__main__ import main
from duoscore.schema import RESULT_NAMES
from duoscore.sources.paths import fresh_dir


def test_study_job_from_the_command_line(spark, sf001, capsys):
    out = fresh_dir(spark, "cli-study")
    listings = os.path.join(sf001, "game_listings.parquet")
    main(["study", listings, out, "--format", "csv", "--min-genre-games", "5"])
    printed = capsys.readouterr().out
    assert all(name in printed for name in RESULT_NAMES)
    assert sorted(os.listdir(out)) == sorted(RESULT_NAMES)
    with pytest.raises(FileExistsError):
        main(["study", listings, out])


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["bogus"])
