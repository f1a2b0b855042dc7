"""Ready-to-run queries: each takes a SparkSession and a directory of Parquet tables.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``; to choose the
output path, call the job in ``boutbook.plans`` or ``boutbook.streaming`` directly. Each module has
a ``*_sql`` counterpart with equivalent DuckDB SQL, used as the reference in tests.
"""
