"""Run each streaming job against an export folder by replaying its tables as incoming files."""

import dataclasses
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.numbers import cast_decimals_to_double
from spokehouse.schemas import ORDER_ITEMS, ORDERS, RetailTable
from spokehouse.session import map_concurrently
from spokehouse.sources.datasets import read_bookings, read_feeds, read_shop
from spokehouse.sources.folders import create_temp_folder
from spokehouse.streaming import orders, totals
from spokehouse.streaming.line_match import match_order_lines

REPLAY_BATCHES = 3
