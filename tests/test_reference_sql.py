"""Jobs against the reference SQL that states what they return."""

from importlib import resources

import pytest

from payfeat import jobs
from payfeat.plans import sql
from tests.compare import assert_same

NAMES = sorted(f.name.removesuffix(".sql") for f in resources.files(sql).iterdir() if f.name.endswith(".sql"))


@pytest.mark.parametrize("name", [n for n in NAMES if hasattr(jobs, n)])
def test_job_returns_what_its_sql_states(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    assert_same(getattr(jobs, name)(spark, folder), folder, sql.reference_sql(name))
