"""Whole jobs: each function takes ``(spark, data_dir)``, reads the lab tables under
``data_dir`` and returns the job's result as a lazy DataFrame."""
