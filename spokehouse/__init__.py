"""Apache Spark ETL, data quality and reporting jobs for a bicycle retailer and a hotel."""

__version__ = "0.1.0"
