"""Link prediction on the time-weighted contact graph, and its evaluation."""
