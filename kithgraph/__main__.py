"""CLI entry point for ``python -m kithgraph`` and ``spark-submit kithgraph/__main__.py``."""

from kithgraph.cli import main

if __name__ == "__main__":
    main()
