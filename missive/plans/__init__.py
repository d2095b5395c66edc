"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the tables it needs from that
folder, runs the operators and returns the result DataFrame. Jobs that publish a table write
it under the session's shared work folder and return what was written."""
