"""Check that the documented query list is complete and up to date."""

import re
from pathlib import Path

from wardlens.queries.listing import all_queries


def test_docs_list_every_query_with_its_docstring():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    documented = dict(re.findall(r"^\| `(\w+)` \| (.+) \|$", page, re.MULTILINE))
    docstrings = {
        name: query.__doc__.replace("``", "`") for name, query in all_queries().items()
    }
    assert documented == docstrings
