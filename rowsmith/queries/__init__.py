"""Built-in queries over a directory of Parquet tables.

Every public function in this package's modules takes ``(spark, data_dir)``, reads tables named
``<data_dir>/<table>.parquet``, and returns a DataFrame. Queries that run a full job write its
output to a new scratch directory and return that output.
"""
