"""Whole jobs: each reads the stored tables of a data folder, runs the
operators and writes its outputs under the session's working folder.

Every job function takes ``(spark, data_dir)`` and returns its result as a
DataFrame, read back from what it wrote where the job writes files.
"""
