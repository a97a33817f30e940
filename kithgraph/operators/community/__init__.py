"""Seeded community search: score the vertices, hill-climb from seeds to centers, and grow communities from them."""
