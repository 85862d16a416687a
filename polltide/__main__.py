"""Entry point for running a job with ``python -m polltide`` or ``spark-submit``."""

from polltide.cli import main

if __name__ == "__main__":
    main()
