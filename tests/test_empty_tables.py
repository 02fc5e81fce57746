"""Test every job against empty input tables."""

import pytest

from ludolake import presets
from ludolake.jobs import JOBS
from ludolake.schemas import CURATED_FIELDS


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_input(spark, empty_dir, job):
    rows = JOBS[job](spark, empty_dir).collect()

    if job == "owners_summary":
        assert sorted(row.owners for row in rows) == sorted(presets.OWNER_LABELS)
        assert {row.games for row in rows} == {0}
    elif job == "describe_curation":
        assert {row.name for row in rows if row.stage == "curated"} == set(
            CURATED_FIELDS
        )
    else:
        assert rows == []
