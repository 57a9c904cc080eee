"""CLI entry point for ``python -m fairstream`` and ``spark-submit``."""

from fairstream.cli import main

if __name__ == "__main__":
    main()
