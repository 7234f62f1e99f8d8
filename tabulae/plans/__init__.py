"""Named jobs.  Each public job takes the session and a folder and returns a DataFrame.

The folder holds one Parquet dataset per table, named ``<table>.parquet``;
for the file loads in ``file_loads`` it is a landing folder of export files.
"""
