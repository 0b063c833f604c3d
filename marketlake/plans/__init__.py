"""Jobs and queries over a data folder holding the store's Parquet tables.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame over
the whole tables; run parameters (clocks, windows) default to values derived
from the data so that a run is reproducible.
"""
