"""Read the retail and hotel tables with their declared schemas.

An export folder contains one ``<name>.parquet`` file or folder per table: the stored retail tables,
the archived feeds and the hotel bookings.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse import schemas
from spokehouse.schemas import BOOKING_CSV_LINES, BOOKINGS, RetailTable
from spokehouse.sources import folders
from spokehouse.sources.keyed_table import KeyedTable
from spokehouse.sources.parquet import read_table

LOADED_BOOKINGS_DIR = "bookings"


class MissingTableError(LookupError):
    """Raised when a table is missing or only partially written."""


class Shop:
    """Lazily loaded DataFrames for customers, products, orders and order lines.

    By convention, a ``Shop`` parameter named ``feeds`` holds raw feed lines; any other holds
    typed rows.
    """

    def __init__(self, open_table: Callable[[RetailTable], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, **frames: DataFrame) -> "Shop":
        """Build from DataFrames named ``customer``, ``product``, ``orders`` and ``order_items``.

        Only the tables that a report reads are required.
        """
        return cls(lambda table: frames[table.name])

    def __getitem__(self, table: RetailTable) -> DataFrame:
        return self._open_table(table)

    @property
    def customers(self) -> DataFrame:
        return self[schemas.CUSTOMER]

    @property
    def products(self) -> DataFrame:
        return self[schemas.PRODUCT]

    @property
    def orders(self) -> DataFrame:
        return self[schemas.ORDERS]

    @property
    def lines(self) -> DataFrame:
        return self[schemas.ORDER_ITEMS]


def has_table(spark: SparkSession, folder: str, table: RetailTable) -> bool:
    """Return whether the table exists in ``folder`` as an export or load output, even partially."""
    paths = (
        _get_export_path(folder, table.export_name),
        get_loaded_table(spark, folder, table).path,
    )
    return any(folders.exists(spark, path) for path in paths)


def resolve_table_path(spark: SparkSession, folder: str, table: RetailTable) -> str:
    """Return the path of a retail table in an export folder or a load's target folder.

    Raises :class:`MissingTableError` if the table is missing or was partially written by an
    interrupted job, so that reports never use incomplete data.
    """
    export_path = _get_export_path(folder, table.export_name)
    loaded_table = get_loaded_table(spark, folder, table)
    if folders.exists(spark, export_path):
        return export_path
    if not loaded_table.is_whole():
        raise MissingTableError(
            f"{loaded_table.path} is absent or torn; run the job that writes it"
        )
    return loaded_table.path


def resolve_bookings_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the loaded bookings if the load completed, otherwise the export path."""
    loaded_path = f"{folder}/{LOADED_BOOKINGS_DIR}"
    return (
        loaded_path
        if folders.is_complete(spark, loaded_path)
        else _get_export_path(folder, BOOKINGS.name)
    )


def get_loaded_table(
    spark: SparkSession, folder: str, table: RetailTable
) -> KeyedTable:
    """Return the :class:`KeyedTable` for a retail table in a load or merge target folder."""
    return KeyedTable(spark, f"{folder}/{table.name}", table.schema, table.key)


def read_shop(spark: SparkSession, folder: str) -> Shop:
    """Read the typed retail tables from an export or from the output of a load or merge."""
    return Shop(
        lambda table: read_table(
            spark, resolve_table_path(spark, folder, table), table.schema
        )
    )


def read_feeds(spark: SparkSession, folder: str) -> Shop:
    """Read the raw feed lines for each retail table from an export folder."""
    return Shop(
        lambda table: _read_export_table(
            spark, folder, table.feed_name, table.feed_schema
        )
    )


def read_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed bookings from an export or from the output of the hotel load."""
    return read_table(spark, resolve_bookings_path(spark, folder), BOOKINGS.schema)


def read_booking_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived raw lines of the hotel CSV files from an export folder."""
    return _read_export_table(
        spark, folder, BOOKING_CSV_LINES.name, BOOKING_CSV_LINES.schema
    )


def _read_export_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    return read_table(spark, _get_export_path(folder, name), schema)


def _get_export_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"
