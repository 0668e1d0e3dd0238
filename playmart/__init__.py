"""playmart: a Spark-native data lake for a music-streaming service.

It turns a song catalog and the app's activity log into a star schema (a
``songplays`` fact with ``songs``, ``artists``, ``users`` and ``time``
dimensions) written as partitioned Parquet, and profiles the raw inputs for
duplicates, conflicting names and plays that match no catalog record.

Everything is expressed with the DataFrame API so that Catalyst plans it and
the work is partitioned across executors; nothing is collected to the driver.
"""

__all__ = ["session", "schemas"]
