"""Registry of predefined queries and reports, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from spokehouse.adhoc import bookings, customers, orders, products
from spokehouse.hotel import demand, occupancy, overbooking
from spokehouse.hotel import queries as hotel
from spokehouse.hotel import revenue as hotel_revenue
from spokehouse.models import queries as models
from spokehouse.plans import queries as plans
from spokehouse.quality import queries as quality
from spokehouse.retail import (
    audiences,
    brands,
    cross_selling,
    identity,
    loyalty,
    revenue,
    spending,
)
from spokehouse.retail import queries as retail
from spokehouse.streaming import queries as streaming

_QUERY_MODULES = (
    retail,
    hotel,
    quality,
    plans,
    streaming,
    models,
    customers,
    products,
    orders,
    bookings,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions. Each takes a session and an export directory."""
    return _get_public_functions(_QUERY_MODULES)


def get_query_descriptions() -> dict[str, str]:
    """Map each query name to the first line of its docstring."""
    return {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_all_queries().items()
    }


def get_shop_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the reports whose only required parameter is ``shop``."""
    modules = (audiences, brands, cross_selling, identity, loyalty, revenue, spending)
    return _find_reports_by_input("shop", modules)


def get_booking_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the reports whose only required parameter is ``bookings``."""
    return _find_reports_by_input(
        "bookings", (demand, occupancy, overbooking, hotel_revenue)
    )


def _find_reports_by_input(
    input_param: str, modules: Iterable[ModuleType]
) -> dict[str, Callable]:
    def get_required_params(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return {
        name: f
        for name, f in _get_public_functions(modules).items()
        if get_required_params(f) == [input_param]
    }


def _get_public_functions(modules: Iterable[ModuleType]) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
