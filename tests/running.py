"""Helper for running parametrized test cases concurrently.

On small tables, query planning dominates the run time and uses only one core.
"""

import inspect
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

_WORKERS = min(os.cpu_count(), 8)


def run_cases_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, run_case: Callable
):
    """Call ``run_case`` for each selected test that uses the calling module-scoped fixture.

    ``run_case`` takes its own SparkSession, then a subset of the test parameters, matched by name.
    Return a function that takes those parameters and returns the case's result or raises its error.
    """
    _, *param_names = inspect.signature(run_case).parameters
    cases = dict.fromkeys(
        tuple(test.callspec.params[name] for name in param_names)
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(_WORKERS) as pool:
        futures = {
            case: pool.submit(run_case, spark.newSession(), *case) for case in cases
        }
    return lambda *case: futures[case].result()
