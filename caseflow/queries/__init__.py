"""Standard reports, each a function that takes a Spark session and the input table directory.

Reports call the operators and jobs with the parameters in :mod:`caseflow.queries.standard`. Any
tables they write go to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``<module>_sql`` with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
