"""Batch jobs. Each takes a Spark session and an input directory, and returns its result.

Jobs that write results also take ``output_dir`` and write to ``<output_dir>/<job>/``. If it is
omitted, they use a new directory under ``spark.checkpoint.dir``.
"""
