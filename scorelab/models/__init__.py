"""Models and their distributed training routines.

Training rows stay partitioned on the executors. Each pass over the data is one Spark job that aggregates statistics
whose size depends only on the model, and models that are fitted together share the same passes.
"""
