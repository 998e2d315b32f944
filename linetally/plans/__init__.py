"""Ready-made jobs over the landed tables.

Each job has a core function over DataFrames and a wrapper taking
``(spark, base)``, where ``base`` is the folder holding the tables as
``<name>.parquet``.  Expected-result SQL for DuckDB, where a job's result can be
stated exactly, sits beside the job as a ``*_SQL`` constant.
"""
