"""Entry point for ``python -m moodwire`` and for ``spark-submit``."""

from moodwire.cli import main

if __name__ == "__main__":
    main()
