"""Every job with a reference SQL formulation matches DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import venturelens.plans as plans
from venturelens.plans import reference_sql, reference_sql_names

from compare import compare_with_sql


def _plan(name: str):
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"venturelens.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    compare_with_sql(_plan(name)(spark, data_dir), data_dir, reference_sql(name))
