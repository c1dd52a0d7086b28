"""Query registry. A query is a public function taking `(spark, data_dir)` in a package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from importlib import import_module
from types import NoneType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from leadledger.rules import Rules

Query = Callable[[SparkSession, str], DataFrame]
ParameterParser = Callable[[str], object]

PACKAGES = (
    "ingest",
    "plans",
    "incremental",
    "streaming",
    "audits",
    "reports",
    "journeys",
    "estimates",
    "graphs",
    "models",
)

_PARAMETER_PARSERS: dict[object, ParameterParser] = {
    str: str,
    int: int,
    float: float,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
}


class ParameterError(ValueError):
    """Raised when a query is given an unknown parameter or an invalid value."""


def discover_queries(package: str) -> dict[str, Query]:
    module = import_module(f"leadledger.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }


def _get_parameter_parser(type_hint: object) -> ParameterParser | None:
    """Return a string parser for a type, or None if unsupported. Lists are comma-separated; `none` parses to None."""
    if not get_args(type_hint):
        return _PARAMETER_PARSERS.get(type_hint)
    inner_parser = _get_parameter_parser(get_args(type_hint)[0])
    if inner_parser and NoneType in get_args(type_hint):
        return lambda text: None if text == "none" else inner_parser(text)
    if inner_parser and get_origin(type_hint) in (Collection, Sequence):
        return lambda text: [inner_parser(item) for item in text.split(",") if item]
    return None


def get_query_parameters(query: Query) -> dict[str, ParameterParser]:
    """Return a parser for each optional query parameter that can be parsed from a string."""
    type_hints = get_type_hints(query)
    parsers = {
        name: _get_parameter_parser(type_hints[name])
        for name in list(inspect.signature(query).parameters)[2:]
    }
    return {name: parser for name, parser in parsers.items() if parser}


def build_query_kwargs(
    query: Query, settings: Iterable[str], rules: Rules
) -> dict[str, object]:
    """Parse settings like `start=2025-07-01` into keyword arguments, adding `rules` if the query accepts it."""
    parameters = get_query_parameters(query)
    kwargs = {"rules": rules} if "rules" in inspect.signature(query).parameters else {}
    for name, separator, text in (setting.partition("=") for setting in settings):
        if name not in parameters or not separator:
            raise ParameterError(
                f"{query.__name__} takes NAME=VALUE for {', '.join(parameters) or 'no parameter'}"
            )
        try:
            kwargs[name] = parameters[name](text)
        except (ValueError, KeyError) as error:
            raise ParameterError(
                f"cannot read {text!r} as the value of {name}"
            ) from error
    return kwargs
