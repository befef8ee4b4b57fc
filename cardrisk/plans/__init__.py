"""Jobs over a lake folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the tables (``txn_lake.parquet``,
``card_holders.parquet`` and so on).
"""
