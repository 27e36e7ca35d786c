"""Ready-to-run jobs: each takes a session and the folder holding the book's
Parquet tables, and returns its result as a DataFrame.

They use the default run parameters of the month-end report (cut-off
2023-11-30, spot 17.2333) unless their docstring says otherwise. Jobs that
publish files write them under a new folder inside the cluster's shared
checkpoint folder.
"""
