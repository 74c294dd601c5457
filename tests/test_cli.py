"""The command line lists and runs jobs."""

import os

from fieldhouse.__main__ import main
from fieldhouse.catalog import JOBS


def test_list_prints_every_job(capsys):
    main(["list"])
    assert capsys.readouterr().out.split() == sorted(JOBS)
