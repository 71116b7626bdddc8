"""Entry point for ``python -m scorelab`` and for ``spark-submit``."""

from scorelab.cli import main

if __name__ == "__main__":
    main()
