"""Job entry points. Each takes a SparkSession and a source of input tables and returns its result.

Dates are derived from the event's ``time`` column. Unless a job states otherwise, rows with a null
user are ignored and rows are not deduplicated. Jobs that write data take an ``output`` folder or a
``table`` name; if it is omitted, they do a trial run in a new folder under
``spark.checkpoint.dir``. Most jobs that report on all dates accept a ``since`` date and then scan
only the days they need.

Each module has a companion ``<module>_sql`` module with equivalent DuckDB SQL queries. The tests
validate job output against these reference queries.
"""
