"""lakerefine: a Spark-native daily listings pipeline.

Raw paged JSON feeds are landed as bronze newline-delimited JSON, cleaned into a
silver table of one row per listing and day, counted into a gold table by type
and place, checked by data-quality rules before each publish, and queried by
optional exact-match lookups.  Every step is a function over DataFrames or
Columns, so Catalyst plans the whole chain.
"""

__all__ = ["schemas"]
