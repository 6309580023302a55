"""Entry point for running jobs with `python -m latewatch` or `spark-submit`."""

from latewatch.cli import main

if __name__ == "__main__":
    main()
