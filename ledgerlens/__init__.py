"""ledgerlens: data quality and trusted metrics for peer-to-peer payments, on Spark.

Operators are plain functions from DataFrames to DataFrames (``ledgerlens.operators``);
jobs that read a folder of tables and run a whole report live in ``ledgerlens.plans``;
continuous versions of the event jobs live in ``ledgerlens.streaming``.
"""

__version__ = "0.1.0"
