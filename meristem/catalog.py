"""Catalog of built-in queries. Each query is a function taking a session and a data directory."""

import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "sources",
    "models",
    "marts",
    "metrics",
    "quality",
    "analytics",
    "learning",
    "plans",
    "streaming",
)
# String parsers keyed by type annotation. Multi-value options are comma-separated.
_OPTION_PARSERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    tuple[date, date]: lambda text: tuple(
        map(date.fromisoformat, text.partition(",")[::2])
    ),
}


class UnsupportedOption(ValueError):
    """Raised when a query option is unknown or its value is invalid."""


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"meristem.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_options(query: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    """Return a query's string-parsable parameters, excluding the session and data directory."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    return {
        option.name: option
        for option in parameters
        if option.annotation in _OPTION_PARSERS
    }


def parse_options(
    query: Callable[..., DataFrame], settings: Iterable[str]
) -> dict[str, object]:
    """Parse settings such as ``as_of=2025-12-31`` into keyword arguments for a query."""
    options, kwargs = get_query_options(query), {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in options:
            valid_names = ", ".join(options) or "none"
            raise UnsupportedOption(
                f"{query.__name__} has no option {name}; it has {valid_names}"
            )
        try:
            kwargs[name] = _OPTION_PARSERS[options[name].annotation](raw_value)
        except ValueError as exc:
            raise UnsupportedOption(
                f"{raw_value!r} is no value for {name}: {exc}"
            ) from exc
    return kwargs
