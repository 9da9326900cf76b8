"""Every job with a reference statement returns exactly the statement's rows."""

from __future__ import annotations

import os

import pytest

from sellerpulse import jobs
from sellerpulse.oracle import reference_sql
from tests.compare import differences, duck

STATEMENTS = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(root):
    c = duck(root)
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, root, con, name):
    df = getattr(jobs, name)(spark, root)
    assert differences(df, con, STATEMENTS[name]) == []
