"""songtrail: a Spark-native history of the songs that music communities share.

The library snapshots the hot posts of each configured community, splits artist
and track out of every title, matches them to a track catalogue with audio
features, lands the results as partitioned tab-separated files and keeps a
day-by-day post history with first and latest flags, in batch or with
Structured Streaming.  Every operator is a DataFrame -> DataFrame function;
only ``sources`` and ``plans`` touch storage.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
