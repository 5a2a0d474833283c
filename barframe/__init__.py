"""Market-wide price series analytics on Apache Spark.

A *bar* holds one symbol's open, high, low and close prices and its volume for one period. The
package loads bars from vendor downloads, profiles them, derives indicators, candles and returns,
and ranks and correlates symbols, in both batch and streaming modes.
"""

__version__ = "0.1.0"
