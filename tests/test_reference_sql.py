"""Every job with reference SQL returns the same bag of rows as DuckDB running that SQL."""

import importlib

import pytest

from conftest import as_bag, duck

MODULES = ["market", "calendar", "messages", "streams", "feed_quality", "intraday", "reports"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tidemark.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(mod, job):
                    out.append(pytest.param(m, job, name, id=f"{m}.{job}"))
    return out


@pytest.mark.parametrize("module,job,sql_name", _cases())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, module, job, sql_name, folder):
    from conftest import DATA_ROOT

    tables_dir = f"{DATA_ROOT}/{folder}"
    mod = importlib.import_module(f"tidemark.plans.{module}")
    got = as_bag(getattr(mod, job)(spark, tables_dir).collect())
    expected = as_bag(duck(tables_dir).execute(getattr(mod, sql_name)).fetchall())
    assert len(got) == len(expected)
    assert got == expected
