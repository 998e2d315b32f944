"""linetally: batch and streaming analytics over landed text lines on Apache Spark.

The package turns raw landed lines (one row per line of a text file) into word,
token, character and line statistics, validated student/location/score records,
key-list filters, ordered and sharded exports, incremental day merges and
continuously maintained streaming results.  Everything is expressed with the
DataFrame API so Catalyst plans it and it scales out with the cluster.
"""

__version__ = "0.1.0"
