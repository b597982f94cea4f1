"""Test loading CSV files whose columns match the target table schemas."""

from spokehouse.plans.table_files import load_table_files
from spokehouse.sources import keyed_table
from spokehouse.sources.datasets import read_shop
from tests.builders import bag
from tests.interruptions import stopped_at

# Synthetic files. Customer 2 has conflicting records, so its rejection cascades to order 2 and its line.
FILES = {
    "customer": [
        '1;" Ada ";"a;\r\n""b""";;;;;;;;;;;;',
        "2;Bo;;;;;;;;;;;;;",
        "2;bo;;;;;;;;;;;;;",
        "3;short",
    ],
    "product": [
        "1;A;;;;1.5;2",
        "",
        '"1"; A ;"";;;1.50;2.0',
        "   ",
        "2;B;;;;dear;",
        ";C;;;;;",
    ],
    "orders": ["1;1;2019-01-01;y;Approved", "2;2;;;", "2;2;;;", "3;;;;"],
    "order_items": ["1;1;1;3.0;10;4", "2;2;1;1;10;4", "3;3;2;1;10;4"],
}


def test_load_accounts_for_each_line_once_and_is_idempotent_on_restart(spark, tmp_path):
    source_dir = tmp_path / "files"
    target_dir = f"{tmp_path}/tables"
    for table_name, lines in FILES.items():
        (source_dir / table_name).mkdir(parents=True)
        (source_dir / table_name / "a.csv").write_bytes(
            "\r\n".join(["header", *lines[:2]]).encode()
        )
        (source_dir / table_name / "b.csv").write_text(
            "\n".join(["header", *lines[2:], ""])
        )
    with stopped_at(keyed_table, "write_table", call=3):
        load_table_files(spark, str(source_dir), target_dir, ";")

    assert bag(load_table_files(spark, str(source_dir), target_dir, ";")) == [
        ("customer", 4, 1, 2, 0, 0, 1, 10, 0),
        ("order_items", 3, 0, 0, 0, 2, 1, 0, 14),
        ("orders", 4, 0, 0, 1, 1, 2, 8, 0),
        ("product", 4, 2, 0, 1, 0, 1, 1, 3.5),
    ]
    customer_names = bag(
        read_shop(spark, target_dir).customers, "first_name", "last_name"
    )
    assert customer_names == [("Ada", 'a;\r\n"b"')]
    assert bag(
        spark.read.parquet(f"{target_dir}/quarantine/customer"), "first_name", "reason"
    ) == [
        ("Bo", "customer_id: conflict"),
        ("bo", "customer_id: conflict"),
        ("short", "unparsed_line: malformed"),
    ]
    quarantined_items_df = spark.read.parquet(f"{target_dir}/quarantine/order_items")
    assert bag(quarantined_items_df, "order_item_id", "reason") == [
        (2, "order_id: missing_parent"),
        (3, "product_id: missing_parent"),
    ]
