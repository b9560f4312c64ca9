"""Activity, problem, account and referral jobs against their reference SQL."""

from __future__ import annotations

import pytest

from retainer.plans import report_jobs, retention_jobs
from retainer.plans.report_sql import REFERENCE_SQL
from tests.support import assert_same_rows


def _job(name):
    return getattr(report_jobs, name, None) or getattr(retention_jobs, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_same_rows(_job(name)(spark, root), root, REFERENCE_SQL[name])
