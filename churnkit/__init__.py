"""churnkit: binary-classification analytics on Spark.

Validate labelled tables, derive features, make exact reproducible splits,
train and tune gradient-boosted trees with MLlib, evaluate and gate model
versions, explain predictions, test for drift and monitor scored traffic in
batch or with Structured Streaming.  Every operator is a function from
DataFrames to a DataFrame; the churn columns in :mod:`churnkit.schema` are
one configuration of those operators.
"""

__version__ = "0.1.0"
