"""Named queries over a folder of input tables, each `(spark, data_dir) -> DataFrame`."""
