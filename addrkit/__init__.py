"""addrkit: clean, geocode, profile and summarize large address tables on Spark.

The library is a set of plain functions from DataFrame to DataFrame (operators),
Column to Column (functions), readers and writers (sources), end-to-end jobs that
take a session and a data folder (plans) and continuous jobs (streaming).
"""

__version__ = "0.1.0"
