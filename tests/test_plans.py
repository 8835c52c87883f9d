"""Batch jobs plan entirely in the JVM: no Python evaluation nodes."""

import inspect

import pytest

from streamtally.plans import access_log_jobs, blacklist_jobs, word_jobs

PYTHON_NODES = ("Python", "ArrowEval", "MapInPandas", "FlatMapGroupsInPandas", "BatchEval")

# The frequent-words summary runs a per-task pandas step by design.
PANDAS_BY_DESIGN = {"heavy_words"}


def batch_jobs():
    for module in (access_log_jobs, blacklist_jobs, word_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                yield name, fn


@pytest.mark.parametrize("name, fn", list(batch_jobs()), ids=[n for n, _ in batch_jobs()])
def test_job_has_no_python_nodes(spark, sf0001, name, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    found = [node for node in PYTHON_NODES if node in plan]
    if name in PANDAS_BY_DESIGN:
        assert found
    else:
        assert not found, found
