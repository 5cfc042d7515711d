"""Job entry points. Each takes `(spark, data_dir, ...)` and returns a DataFrame.

Jobs that write data also take `output_dir`, the warehouse root, which defaults to a new directory under
spark.checkpoint.dir. The `sql` directory contains independent reference queries for most jobs.
"""
