"""Run a job with ``python -m shorecount``, or pass this file to ``spark-submit``."""

from shorecount.cli import main

if __name__ == "__main__":
    main()
