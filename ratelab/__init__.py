"""ratelab: interest-rate and inflation series pipelines on Apache Spark.

Landing JSON files become a raw text table (bronze), a typed table keyed by series
and date (silver) and monthly real-rate metrics (gold), with data-quality gates
and duplicate-key audits at every layer. Every operator is a DataFrame
transformation; only table writes and gate enforcement run actions.
"""

__version__ = "0.1.0"
