"""Readers that turn delivered file contents into rows.

Every reader takes a DataFrame of files with at least ``file_name`` and ``content``
(binary) columns: the rows of a landing-folder table, or the output of
``spark.read.format("binaryFile")``. Each file is one row, so one task parses a whole
file and files spread over all executors.
"""
