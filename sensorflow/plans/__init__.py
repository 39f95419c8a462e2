"""Jobs and reports over a folder of tables.

Each function here takes a session and the folder holding
``sensors.parquet``, ``measurements.parquet``, ``messages.parquet`` and
``requests.parquet`` and returns a DataFrame. Functions that write keep their
tables in a fresh store under the session's shared ``spark.checkpoint.dir``.
"""
