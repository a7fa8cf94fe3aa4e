"""Each job with reference SQL returns the same rows as that SQL (as multisets)."""

from __future__ import annotations

import pytest

from basketlens.plans import anomalies, approx, ingest, mining, quality, reports, sales, segments
from basketlens.plans.oracles import reference_sql
from tests.helpers import diff, duck_rows, rows_of

MODULES = [ingest, quality, anomalies, mining, segments, sales, approx, reports]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


CASES = sorted(n for n in reference_sql() if job(n) is not None)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, which, sf001, odd_dir):
    tables = sf001 if which == "sf0.01" else odd_dir
    got = rows_of(job(name)(spark, tables))
    want = duck_rows(reference_sql()[name], tables)
    assert sum(got.values()) == sum(want.values()), diff(got, want)
    assert got == want, diff(got, want)
