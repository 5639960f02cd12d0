"""tablelab: DataFrame operators for exploring raw tables and preparing them for learning.

The package is organised by role:

- ``sources``: readers for text, delimited, lookup and corpus inputs, and the split writers.
- ``functions``: column expressions (field splitting, number parsing, text tokens).
- ``operators``: table operators (summaries, positions and splits, nearest-value
  matching, dictionaries, classifier metrics, reshaping, sketches).
- ``models``: fitted stages built on ``pyspark.ml`` (trees, forests, factor models,
  clustering, principal components, naive Bayes, latent semantic analysis).
- ``plans``: the named jobs over the project's tables; each takes ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the purchase report and rating counts.
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]
