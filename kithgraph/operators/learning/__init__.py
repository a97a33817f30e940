"""Machine learning models trained on the graph and the contact log."""
