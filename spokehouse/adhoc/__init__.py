"""Short ad hoc queries, each taking a SparkSession and an export directory.

They also serve as templates for new reports: each demonstrates one filter, join, aggregation or
window pattern that scales to large, skewed tables.
"""
