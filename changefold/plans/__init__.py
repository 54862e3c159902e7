"""Built-in jobs.

Every job takes a SparkSession and ``source_dir``, the directory containing the topics and exports, and
returns a DataFrame. Jobs that write output also take ``output_dir``, and restartable jobs take ``state_dir``.
If omitted, these default to a new directory under ``spark.checkpoint.dir``.
"""
