"""Jobs: each reads the tables of one data folder and returns a DataFrame.

A job takes ``(spark, data_dir)``; ``data_dir`` holds one ``<table>.parquet``
per table. Jobs compose the operators into one lazy plan.
"""
