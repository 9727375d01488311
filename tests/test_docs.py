import re
from pathlib import Path

from matchlake.jobs import discover_jobs


def test_documented_jobs_match_discovered_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) == sorted(
        discover_jobs()
    )
