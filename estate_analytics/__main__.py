"""Entry point for ``python -m estate_analytics``. This file can also be passed to ``spark-submit``."""

from estate_analytics.cli import main

if __name__ == "__main__":
    main()
