"""Categorical feature engineering, model evaluation and recommendation on Spark DataFrames.

Subpackages:

* ``sources``   -- declared table schemas, readers and restart-safe writers.
* ``functions`` -- Column-level building blocks (seeded hashes, record parsing, tokens).
* ``operators`` -- DataFrame-to-DataFrame operators: profiling, encoders, ranks,
  similarity, rating models and classifiers.
* ``plans``     -- end-to-end jobs over the access and movie tables.
* ``streaming`` -- Structured Streaming jobs over the ratings log and scoring requests.
"""

__version__ = "0.1.0"
