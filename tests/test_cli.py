"""The command-line runner finds jobs by name and writes their results."""

from __future__ import annotations

import os

from eventide.__main__ import jobs, main


def test_unknown_job():
    assert main(["run", "no_such_job", "--base", "x", "--out", "y"]) == 2
