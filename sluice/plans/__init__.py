"""The jobs of each domain.

Each module holds DataFrame-level transforms and, for every job, a function
of ``(spark, data_dir)`` that reads the raw tables below ``data_dir`` and
returns the result DataFrame.  Where plain SQL states what a job returns,
the module keeps that SQL as a constant named ``<JOB>_SQL``; it reads the
raw tables as views of the same names and serves as an independent check.
"""
