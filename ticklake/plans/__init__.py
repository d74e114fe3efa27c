"""Whole jobs: each reads a data folder and returns its result as a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the defaults documented
on the job. Jobs that write (tables, stream checkpoints, metrics) write under the shared
folder named by ``spark.checkpoint.dir``.
"""
