"""critiq: review analytics on Spark.

Reads product reviews (as tables or as raw CSV files), separates rows that fail
validation into an error log, and computes rating overviews, the most helpful
reviews, the most active reviewers and recommendation shares, over the whole
input or per event-time window, as DataFrames and as a chart-ready JSON report.
Every step is a DataFrame transformation, so Spark plans and distributes it.
"""

__version__ = "0.1.0"
