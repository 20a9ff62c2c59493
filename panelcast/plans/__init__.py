"""Batch jobs that compute a result from a directory of input tables.

Every job is a function ``job(spark, source)`` that returns a DataFrame. Jobs that also write data
take the destination as ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. *Training rows* are those in the earliest half of the panel's periods, and
*holdout rows* are the rest.

Each module has a companion ``NAME_sql.py`` with a DuckDB SQL reference implementation used by the tests.
"""
