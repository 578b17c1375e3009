"""Jobs: each function takes a session and a data-set folder and returns the job's result.

A data-set folder holds the tables as ``<name>.parquet``.  Jobs that write (stores, CSV and JSON
outputs, quarantine tables) write under the session's working folder (``spark.checkpoint.dir``)
and return DataFrames over what they wrote or computed.
"""
