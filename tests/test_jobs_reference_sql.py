"""Table jobs and streams equal their reference SQL (DuckDB) on the sample tables and on the odd tables."""

import importlib
import os

import pytest

from tests.compare import assert_same, duck

MODULES = ["shopscore.plans.retail.curation", "shopscore.streaming.matches", "shopscore.streaming.orders"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in sorted(dir(mod)):
            query = name[:-4].lower()
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, f"{query}_job"):
                out.append(pytest.param(getattr(mod, f"{query}_job"), getattr(mod, name), id=query))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("job,sql", _cases())
def test_matches_reference_sql(spark, base, job, sql):
    path, con = base
    assert_same(job(spark, path), con, sql)
