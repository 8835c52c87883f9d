"""Ready-made jobs over a folder of Parquet tables.

Every job takes ``(spark, tables_dir)``: the session and a folder holding the
input tables (``log_records.parquet``, ``text_lines.parquet`` and so on) and
returns the job's result as a DataFrame. Jobs that must store something (counter
tables, stream checkpoints, snapshots) write under a new folder inside the
session's ``spark.checkpoint.dir`` and return a read of what they wrote.
"""
