"""meridian: Spark-native jobs for hazard exposure, news sentiment, event relay,
grid-series forecasting and regression model comparison.

Every job is a chain of DataFrame transformations planned by Catalyst; the few
pieces of per-group numeric work (series model fits, exact neighbour search)
run as Arrow-batched pandas functions inside Spark tasks.
"""

__version__ = "0.1.0"
