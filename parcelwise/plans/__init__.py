"""Jobs that apply operators and models to the source tables.

Every job is a function ``(spark, source_dir) -> DataFrame``. Jobs that write tables or fitted models also take an
``output_dir``, which must not be shared with other jobs. It defaults to a new directory under ``spark.checkpoint.dir``.
"""
