"""Named jobs: each binds stored tables in a folder to the operators.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
file or folder per table, and returns a lazy DataFrame.
"""
