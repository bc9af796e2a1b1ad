"""ledgerloom: Spark-native reports, integrity checks and guarded updates for a
bank ledger and a shop.

The library is a set of functions from DataFrames to DataFrames
(``ledgerloom.operators``), typed table readers (``ledgerloom.sources``),
column helpers (``ledgerloom.functions``), jobs that read a folder of tables
and run one report or change end to end (``ledgerloom.plans``) and
Structured Streaming forms of the continuous jobs (``ledgerloom.streaming``).
"""

__version__ = "0.1.0"
