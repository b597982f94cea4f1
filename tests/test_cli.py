"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

from datetime import date
from decimal import Decimal

import pytest

from spokehouse import cli
from spokehouse.catalog import get_all_queries
from spokehouse.parameters import parse_report_kwargs
from spokehouse.periods import Period
from spokehouse.retail import audiences, revenue
from tests.builders import day, values

# Command line (without --target) -> a table it must write to the target directory.
COMMANDS = {
    "create --tables {export} --database from_command_line": "orders",
    "repair --source {feeds} --month-first": "repair_log",
    "load --source {feeds}": "order_items",
    "load-files --source {table_files} --sep |": "order_items",
    "merge --source {feeds} --tables {export}": "order_items",
    "erase --tables {export} --ids {export}/shop_orders.parquet": "shop_customers",
    "colocate --tables {export} --buckets 2 --database bucketed": "orders_by_order",
    "audiences --tables {export}": "audience_history",
    "overbooked --tables {export} --period 2018-06-01..2019-01-31 --capacity 3": "overbooked_stays",
    "daily-report --source {feeds} --run-date 2019-01-13 --through 2019-01-14": "daily_revenue",
    "retail-reports --tables {export} --as-of 2018-06-30 --only max_order_gap": "max_order_gap",
    "normalize --tables {export}": "place",
    "line-facts --tables {export}": "order_line_facts",
    "line-stats --tables {export}": "lines",
    "customer-history --tables {export} --source {feeds}": "customer_history",
    "monthly-summary --tables {export} --source {feeds}": "monthly_revenue",
    "active-customers --tables {export}": "buyer_sketches",
    "hotel-load --source {hotel}": "bookings",
    "hotel-clean --source {bookings}": "checked_bookings/outcome=clean",
    "hotel-analysis --source {hotel}": "calendar",
    "stream-files --source {feeds} --progress {progress} --table product": "lines",
    "stream-online-orders --source {feeds} --progress {progress}": "daily_counts",
    "stream-order-status --source {feeds} --progress {progress}": "current_orders",
    "stream-line-match --source {feeds} --progress {progress} --ended": "matches",
    "stream-revenue --tables {export} --source {lines} --progress {progress}": "monthly_revenue",
    "stream-occupancy --source {bookings} --progress {progress}": "occupancy",
    "learn --model occupancy --tables {export}": "forecast",
    "query --name customer_ages --tables {export} --settings as_of=2030-01-01": "customer_ages",
}


@pytest.mark.parametrize(
    ("report", "setting", "value"),
    [
        (revenue.daily_online_orders, "fill_days=true", True),
        (
            revenue.daily_online_orders,
            "period=2019",
            Period(day("2019-01-01"), day("2019-12-31")),
        ),
        (audiences.high_value_customers, "revenue_above=9.5", Decimal("9.5")),
        (
            audiences.senior_professionals,
            "roles=IT:Head,Law:",
            (("IT", "Head"), ("Law", "")),
        ),
    ],
)
def test_settings_are_cast_to_parameter_types(report, setting, value):
    assert list(parse_report_kwargs(report, [setting]).values()) == [value]
    with pytest.raises(ValueError, match="no parameter 'shop'"):
        parse_report_kwargs(report, ["shop=1"])


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_all_queries())
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    "words", [[], ["load", "--source", "x"], ["query", "--name", "profit"]]
)
def test_missing_arguments_exit_with_usage_error(words):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(words)
    assert exc_info.value.code == 2
