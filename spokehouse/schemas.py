"""Table schemas: columns, data types, maximum string lengths and keys."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
MONEY = DecimalType(18, 4)


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` is the name of the referenced table."""

    name: str
    type: DataType
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


# Every feed line starts with a unique line id and its delivery date.
LINE_METADATA_COLUMNS = ["line_id", "file_date"]


@dataclass(frozen=True)
class RetailTable(Table):
    """A retail table definition, with the names of its database export and daily feed."""

    export_name: str
    feed_name: str

    @property
    def id_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == ID]

    @property
    def raw_fields(self) -> list[Field]:
        """The non-id fields, which feeds deliver as unvalidated strings."""
        return [field for field in self.fields if field.type != ID]

    @property
    def feed_schema(self) -> StructType:
        metadata_fields = [StructField("line_id", ID), StructField("file_date", DATE)]
        data_fields = [
            StructField(field.name, ID if field.type == ID else TEXT)
            for field in self.fields
        ]
        return StructType(metadata_fields + data_fields)


CUSTOMER = RetailTable(
    name="customer",
    export_name="shop_customers",
    feed_name="customer_feed",
    fields=(
        Field("customer_id", ID),
        Field("first_name", TEXT, 255),
        Field("last_name", TEXT, 255),
        Field("gender", TEXT, 1),
        Field("dob", DATE),
        Field("job_title", TEXT, 255),
        Field("job_industry_category", TEXT, 255),
        Field("wealth_segment", TEXT, 255),
        Field("deceased_indicator", TEXT, 1),
        Field("owns_car", BOOLEAN),
        Field("address", TEXT, 255),
        Field("postcode", TEXT, 20),
        Field("state", TEXT, 100),
        Field("country", TEXT, 100),
        Field("property_valuation", MONEY),
    ),
)

PRODUCT = RetailTable(
    name="product",
    export_name="shop_products",
    feed_name="product_feed",
    fields=(
        Field("product_id", ID),
        Field("brand", TEXT, 255),
        Field("product_line", TEXT, 255),
        Field("product_class", TEXT, 255),
        Field("product_size", TEXT, 255),
        Field("list_price", MONEY),
        Field("standard_cost", MONEY),
    ),
)

ORDERS = RetailTable(
    name="orders",
    export_name="shop_orders",
    feed_name="order_feed",
    fields=(
        Field("order_id", ID),
        Field("customer_id", ID, parent="customer"),
        Field("order_date", DATE),
        Field("online_order", BOOLEAN),
        Field("order_status", TEXT, 50),
    ),
)

ORDER_ITEMS = RetailTable(
    name="order_items",
    export_name="shop_order_items",
    feed_name="order_item_feed",
    fields=(
        Field("order_item_id", ID),
        Field("order_id", ID, parent="orders"),
        Field("product_id", ID, parent="product"),
        Field("quantity", INT),
        Field("item_list_price_at_sale", MONEY),
        Field("item_standard_cost_at_sale", MONEY),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
RETAIL_TABLES = (CUSTOMER, PRODUCT, ORDERS, ORDER_ITEMS)
RETAIL_TABLES_BY_NAME = {table.name: table for table in RETAIL_TABLES}

# Snowflake schema: transaction references product and customer; customer references place.
SNOWFLAKE_TABLES = (
    Table(
        "place",
        (
            Field("postcode", ID),
            Field("state", TEXT),
            Field("country", TEXT),
            Field("property_valuation", LongType()),
        ),
    ),
    Table(
        "customer",
        (
            Field("customer_id", ID),
            Field("postcode", ID, parent="place"),
            Field("first_name", TEXT),
            Field("last_name", TEXT),
            Field("gender", TEXT),
            Field("dob", DATE),
            Field("job_title", TEXT),
            Field("job_industry_category", TEXT),
            Field("wealth_segment", TEXT),
            Field("deceased_indicator", BOOLEAN),
            Field("owns_car", BOOLEAN),
            Field("address", TEXT),
        ),
    ),
    Table(
        "product",
        (
            Field("product_id", ID),
            Field("brand", TEXT),
            Field("product_line", TEXT),
            Field("product_class", TEXT),
            Field("product_size", TEXT),
        ),
    ),
    Table(
        "transaction",
        (
            Field("transaction_id", ID),
            Field("customer_id", ID, parent="customer"),
            Field("product_id", ID, parent="product"),
            Field("transaction_date", TimestampNTZType()),
            Field("online_order", BOOLEAN),
            Field("order_status", TEXT),
            Field("list_price", DecimalType(10, 3)),
            Field("standard_cost", DecimalType(10, 3)),
        ),
    ),
)

# The hotel exports enforce no constraints, so booking_id may be null or duplicated.
BOOKINGS = Table(
    "hotel_bookings",
    (
        Field("booking_id", TEXT),
        Field("n_adults", INT),
        Field("n_children", INT),
        Field("weekend_nights", INT),
        Field("week_nights", INT),
        Field("meal_plan", TEXT),
        Field("car_parking_space", INT),
        Field("room_type", TEXT),
        Field("lead_time", INT),
        Field("arrival_year", INT),
        Field("arrival_month", INT),
        Field("arrival_day", INT),
        Field("market_segment", TEXT),
        Field("repeated_guest", INT),
        Field("previous_cancellations", INT),
        Field("previous_bookings_not_canceled", INT),
        Field("avg_room_price", MONEY),
        Field("special_requests", INT),
        Field("status", TEXT),
    ),
)

# An archive of the hotel's CSV files, one row per unparsed line.
BOOKING_CSV_LINES = Table(
    "hotel_csv_lines",
    (
        Field("line_id", ID),
        Field("file_name", TEXT),
        Field("line_no", INT),
        Field("raw_line", TEXT),
    ),
)
