"""Predefined reports and jobs over a directory of raw Parquet tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write output also
take ``output_dir``; if omitted, they write to a temporary directory that exists for the lifetime
of the application.
"""
