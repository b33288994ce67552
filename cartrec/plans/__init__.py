"""End-to-end jobs: each reads the project tables from a folder, runs on
Spark and returns a DataFrame.  Module-level ``*_SQL`` constants state the
same results in DuckDB SQL over the tables registered under their names;
they serve as independent checks of the jobs."""
