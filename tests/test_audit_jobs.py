"""Audit and hygiene jobs against their reference SQL, on sf0.01 and on the odd copy."""

from __future__ import annotations

import pytest

from retainer.plans import audit_jobs, hygiene_jobs
from retainer.plans.audit_sql import REFERENCE_SQL
from tests.support import assert_same_rows


def _job(name):
    return getattr(audit_jobs, name, None) or getattr(hygiene_jobs, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_same_rows(_job(name)(spark, root), root, REFERENCE_SQL[name])
