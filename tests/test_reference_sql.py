"""Every job with reference SQL (``<JOB>_SQL`` beside the job) equals DuckDB running that SQL.

Runs on the ``odd`` tables: nulls, repeated rows, repeated and hot keys.
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import data_dir, duck
from tests.helpers import assert_same_bag

MODULES = ["riverbed.plans.words", "riverbed.plans.numbers", "riverbed.plans.keyed", "riverbed.plans.people",
           "riverbed.plans.accounts", "riverbed.plans.clicks", "riverbed.plans.sensors", "riverbed.streaming.jobs",
           "riverbed.streaming.clicks"]
# SQL of estimates: compared with tolerance in test_estimates.py instead
ESTIMATES = {"approx_users_per_hour", "approx_distinct_words_per_file"}


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()) and name[:-4].lower() not in ESTIMATES:
                out.append((m, name[:-4].lower()))
    return out


PAIRS = _pairs()


def test_every_module_has_jobs_with_sql():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("module,job", PAIRS, ids=[j for _, j in PAIRS])
def test_job_matches_reference_sql(spark, module, job, folder):
    mod = importlib.import_module(module)
    rows = getattr(mod, job)(spark, data_dir(folder)).collect()
    expected = duck(folder).execute(getattr(mod, job.upper() + "_SQL")).fetchall()
    assert_same_bag(rows, expected)
