"""Job entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output accept ``out_dir``, the root of a ``Warehouse``. If it is omitted, they write
to a new path in the shared checkpoint directory.
"""
