"""sparkfit: DataFrame operators for preparing data, training models and evaluating them on Spark.

Subpackages:
  sources    -- readers for tables, raw CSV manifests and image collections
  functions  -- column expressions (recoding, formatting, hashing, vectors)
  operators  -- cleaning, grouping, splitting, models, metrics and image transforms
  plans      -- the named jobs that tie operators to the passenger, housing, tumour,
                flower and image tables
  streaming  -- incremental versions of jobs that keep their results current
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
