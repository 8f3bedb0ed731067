"""capstan: Spark-native demand planning, propensity ranking and series analysis.

The library is a set of ``DataFrame -> DataFrame`` operators (``capstan.operators``),
column functions (``capstan.functions``), table sources and sinks
(``capstan.sources``), named batch jobs built from them (``capstan.plans``) and
incremental jobs on Structured Streaming (``capstan.streaming``).
"""

__version__ = "0.1.0"
