"""Check that the queries listed in the documentation match the query catalog."""

import re
from pathlib import Path

from kithgraph.queries.catalog import catalog


def test_every_query_is_listed_with_its_summary():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    documented_summaries = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, re.MULTILINE)
    )
    assert documented_summaries == {
        name: query.summary for name, query in catalog().items()
    }
