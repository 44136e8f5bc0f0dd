"""Job entry points. Each takes a SparkSession and an input folder and returns a DataFrame.

Jobs only read tables, call library code and choose where results are written. A job that persists
data accepts a `location` or a `database`; by default it writes to a new folder under
`spark.checkpoint.dir`. Rerunning a job with the same location resumes it instead of restarting.
Given a `database`, a job operates on that database's tables, so the result can be queried with SQL.
The input folder is then used only for tables missing from the database.

Each module has a companion `<module>_sql.py` with equivalent reference queries in plain DuckDB SQL.
The tests compare the two implementations.
"""
