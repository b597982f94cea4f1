"""Builders for small test DataFrames. Unspecified columns default to null."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from spokehouse import schemas
from spokehouse.sources.datasets import Shop

day = date.fromisoformat


def jan(day_of_month: int) -> date:
    """Return a date in January 2019, the month in which the test feeds are delivered."""
    return date(2019, 1, day_of_month)


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


def bag(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted ascending with nulls last."""
    return sorted(rows(frame, *columns), key=lambda row: [(v is None, v) for v in row])


def values(frame: DataFrame, column: str) -> list:
    return [row[0] for row in bag(frame, column)]


def make_arrow_table(schema: StructType, records: list[dict]) -> pa.Table:
    def cast_value(name, value):
        data_type = schema[name].dataType
        if isinstance(data_type, DecimalType) and value is not None:
            return Decimal(str(value))
        return (
            day(value)
            if data_type == schemas.DATE and isinstance(value, str)
            else value
        )

    typed_records = [
        {name: cast_value(name, value) for name, value in r.items()} for r in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def customer(customer_id, industry=None, **others) -> dict:
    return {"customer_id": customer_id, "job_industry_category": industry, **others}


def product(product_id, brand=None, **others) -> dict:
    return {"product_id": product_id, "brand": brand, **others}


def order(
    order_id, customer_id, order_date="2017-04-01", status="Approved", online=True
) -> dict:
    return dict(
        zip(schemas.ORDERS.columns, (order_id, customer_id, order_date, online, status))
    )


def make_order_line(order_id, price=10, quantity=1, product_id=None, **others) -> dict:
    return {
        "order_id": order_id,
        "product_id": product_id,
        "quantity": quantity,
        "item_list_price_at_sale": price,
        **others,
    }


def make_booking(
    arrival="2018-01-10", nights=1, status="Not_Canceled", price=100, **others
) -> dict:
    year, month, day_of_month = map(int, arrival.split("-"))
    return {
        "booking_id": "B",
        "n_adults": 2,
        "n_children": 0,
        "week_nights": nights,
        "weekend_nights": 0,
        "arrival_year": year,
        "arrival_month": month,
        "arrival_day": day_of_month,
        "avg_room_price": price,
        "status": status,
        **others,
    }


def make_feed_line(day_of_january: int, record: dict, **others) -> dict:
    """Return ``record`` as a feed line with ``file_date`` set to the given day."""
    return {**record, "file_date": jan(day_of_january), **others}


class DataBuilder:
    def __init__(self, spark: SparkSession):
        self.spark = spark

    def frame(self, schema: StructType | str, records) -> DataFrame:
        """Create a DataFrame from dicts, or from tuples in schema order."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records
        ]
        return self.spark.createDataFrame(make_arrow_table(schema, records))

    def table(self, table: schemas.Table, records) -> DataFrame:
        """Create a DataFrame for ``table``. Missing keys default to the 1-based row number."""
        return self.frame(
            table.schema, [{table.key: n, **r} for n, r in enumerate(records, 1)]
        )

    def shop(self, customers=(), products=(), orders=(), lines=()) -> Shop:
        records_by_table = dict(
            zip(schemas.RETAIL_TABLES, (customers, products, orders, lines))
        )
        return Shop(lambda table: self.table(table, records_by_table[table]))

    def feed(self, table: schemas.RetailTable, records) -> DataFrame:
        """Create a feed with raw fields as strings. Line IDs and keys default to 1, 2, 3 and so on."""
        raw_columns = {field.name for field in table.raw_fields}
        lines = [
            {"line_id": n, "file_date": jan(1), table.key: n}
            | {
                name: str(v) if name in raw_columns and v is not None else v
                for name, v in record.items()
            }
            for n, record in enumerate(records, 1)
        ]
        return self.frame(table.feed_schema, lines)

    def feeds(self, customers=(), products=(), orders=(), lines=()) -> Shop:
        records_by_table = dict(
            zip(schemas.RETAIL_TABLES, (customers, products, orders, lines))
        )
        return Shop(lambda table: self.feed(table, records_by_table[table]))

    def bookings(self, records) -> DataFrame:
        return self.frame(schemas.BOOKINGS.schema, records)
