"""Discovery and introspection of named queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattloom import plans

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the :mod:`wattloom.plans` query modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            continue
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries[name] = function
    return queries


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def writes_output(query: Query) -> bool:
    """Return whether the query writes output, indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(query).parameters
