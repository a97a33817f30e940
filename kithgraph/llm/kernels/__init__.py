"""Array kernels that run inside Spark tasks, each on a single bounded batch, tile or group."""
