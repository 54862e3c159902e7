"""Run a job with ``python -m changefold``, or pass this file to ``spark-submit``."""

from changefold.cli import main

if __name__ == "__main__":
    main()
