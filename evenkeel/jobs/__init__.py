"""Runnable jobs. Each takes a SparkSession and an input directory, and returns its result as a DataFrame.

Jobs that write tables also take ``output_dir``. Each module's companion ``<module>_sql`` defines reference queries
for the jobs that can be expressed in SQL.
"""
