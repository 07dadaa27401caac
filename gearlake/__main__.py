"""Entry point for ``python -m gearlake`` and for ``spark-submit``."""

from gearlake.cli import main

if __name__ == "__main__":
    main()
