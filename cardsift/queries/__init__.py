"""Jobs and reports exposed as functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` is a dataset folder (see `cardsift.sources.datasets`). Each query that writes uses its
own scratch lake, so queries never modify shared data and can run in any order.

Each module has a companion `*_sql` module with equivalent DuckDB SQL, used as a test reference.
"""
