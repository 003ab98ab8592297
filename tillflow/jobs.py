"""Discover the library's jobs and streams by name for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from tillflow import lake, models, plans, streaming


def discover_jobs() -> dict[str, Callable]:
    """Find functions that take ``(spark, data_dir)``, run to completion and return a DataFrame."""
    return {
        function.__name__: function
        for function in _find_functions_by_signature("spark", "data_dir")
    }


def streams() -> dict[str, Callable]:
    """Find functions that take a runtime and start one or more streaming queries on it."""
    return {
        function.__name__.removeprefix("start_"): function
        for function in _find_functions_by_signature("runtime")
        if function.__name__.startswith("start_")
    }


def _find_functions_by_signature(*required_params: str) -> Iterator[Callable]:
    for package in (streaming, plans, lake, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_local_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_local_public
                    and _required_parameters(function) == required_params
                ):
                    yield function


def _required_parameters(function: Callable) -> tuple[str, ...]:
    parameters = inspect.signature(function).parameters.values()
    return tuple(param.name for param in parameters if param.default is param.empty)
