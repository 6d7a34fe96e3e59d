"""brokerlake: a Spark-native bronze/silver/gold model for broker transaction exports.

Landing-folder CSV exports are loaded incrementally into an append-only bronze table with file
lineage, cleaned into a typed silver model (staging, instrument and calendar dimensions, trade and
cash-movement facts) and summarized in gold views and reports. Everything is expressed with the
DataFrame API so Spark plans, partitions and parallelizes the work.
"""

__version__ = "0.1.0"
