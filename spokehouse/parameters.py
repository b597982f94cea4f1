"""Parse command-line strings into report keyword arguments."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from decimal import Decimal

from spokehouse.periods import Period


def parse_period(text: str) -> Period:
    """Parse a year such as ``2019`` or a date range such as ``2019-01-01..2019-03-31``."""
    if text.isdigit():
        return Period(date(int(text), 1, 1), date(int(text), 12, 31))
    start, _, end = text.partition("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


def parse_report_kwargs(report: Callable, settings: Iterable[str]) -> dict:
    """Parse settings such as ``k=5`` or ``brands=A,B`` into the types of the report's defaults."""
    parameters = inspect.signature(report).parameters
    optional = {name: p for name, p in parameters.items() if p.default is not p.empty}
    kwargs = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in optional:
            raise ValueError(
                f"{report.__name__} has no parameter {name!r}, only {list(optional)}"
            )
        is_decimal = "Decimal" in str(optional[name].annotation)
        kwargs[name] = (
            Decimal(text)
            if is_decimal
            else _parse_as_default_type(optional[name].default, text)
        )
    return kwargs


def _parse_as_default_type(
    default: object, text: str, separators: str = ",:"
) -> object:
    match default:
        case bool():
            return {"true": True, "false": False}[text.lower()]
        case date():
            return date.fromisoformat(text)
        case Period():
            return parse_period(text)
        case tuple():
            parts = text.split(separators[0])
            return tuple(
                _parse_as_default_type(default[0], part, separators[1:])
                for part in parts
            )
        case None:
            return text
    return type(default)(text)
