"""goldrecord: consolidating product master data from dated attribute feeds on Spark.

Feeds from several systems are read as dated files, cleaned and widened to one
master layout, deduplicated per business key and merged into the master with
per-column ownership rules. Masters are published as versioned snapshots.
"""

__version__ = "0.1.0"
