"""Predefined jobs over a directory of tables (see :class:`hornwork.sources.dataset.Dataset`).

Each job takes a SparkSession and the directory, and returns a DataFrame. Jobs that write data also
take an ``output`` path, which defaults to a scratch directory kept until the application exits.

Each job that can be expressed in SQL is followed by an equivalent reference query in the DuckDB
dialect. The query specifies the job's semantics, and the tests compare the two results.
"""
