"""Complete jobs over the stored tables, one function per job.

Each table-level function takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns a lazy DataFrame; the DataFrame-level
function beside it does the work on DataFrames the caller provides.
"""
