"""trailmark: web-conversion attribution on Apache Spark.

Raw deliveries of website actions, account signups and the page lookup are
staged as text, typed and deduplicated, and every action is attributed to the
signup it most plausibly caused.  On the attributed table sit conversion
metrics, trend forecasts and chi-square tests.  Every job is a lazy Spark
DataFrame plan; nothing is collected to the driver on the way.
"""

__version__ = "0.1.0"
