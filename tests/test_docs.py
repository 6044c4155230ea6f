"""Tests that the query documentation stays in sync with the library."""

from __future__ import annotations

import re
from pathlib import Path

from farehouse.queries import discover_queries


def test_every_query_is_documented_with_its_summary():
    markdown = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    documented = dict(re.findall(r"^\| `(\w+)` \| (.+) \|$", markdown, re.MULTILINE))
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in discover_queries().items()
    }
    assert documented == summaries
