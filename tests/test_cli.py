"""The command-line entry finds every job the README lists and refuses unknown names."""

import re
from pathlib import Path

import pytest

from touchline.__main__ import find_job


def test_every_listed_job_resolves():
    readme = (Path(__file__).resolve().parent.parent / "README.md").read_text()
    table = readme.split("## Jobs", 1)[1].split("##", 1)[0]
    names = set(re.findall(r"`([a-z_]+)`", table))
    names = {n for n in names if not n.startswith("touchline")}
    assert len(names) >= 60
    for name in names:
        assert callable(find_job(name)), name


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
