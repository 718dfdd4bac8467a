"""moodwave: Spark-native analytics of news emotion and music-chart mood.

The package turns landed chart, catalog, news, forum and video feeds into
weekly mood and emotion series, correlates and forecasts them, and publishes
checked marts and reports.  Every operator is a function from DataFrames to a
DataFrame so jobs compose with ``DataFrame.transform`` and Catalyst sees one
plan end to end.
"""

__version__ = "0.1.0"
