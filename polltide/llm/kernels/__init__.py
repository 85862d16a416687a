"""Vectorised kernels that run inside a Spark task, each on one batch, tile or shard of bounded size."""
