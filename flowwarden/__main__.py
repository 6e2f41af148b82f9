"""Entry point for ``python -m flowwarden`` and ``spark-submit flowwarden/__main__.py``."""

from flowwarden.cli import main

if __name__ == "__main__":
    main()
