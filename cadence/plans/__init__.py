"""Jobs over a folder of tables: each is a function ``(spark, tables_dir) -> DataFrame``.

``registry.JOBS`` maps every job name to its function; ``plans/sql`` holds
DuckDB SQL stating what many of the jobs return, used by the test suite.
"""
