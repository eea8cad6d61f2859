"""Ready-made jobs. Each job is a function of ``(spark, base_dir)``.

``base_dir`` is a folder holding one ``<table>.parquet`` per table of the
service. A job reads the tables it needs with their declared schema, runs on the
whole tables and returns the result as a DataFrame. Jobs whose purpose is to
write files (exports, extracts, postings, loads) write into a fresh folder under
the session's checkpoint folder and return what they wrote, read back.

Where a job's result can be stated in SQL, a ``.sql`` file of the same name lies
beside its module; the tests run it with DuckDB over the same tables.
"""
