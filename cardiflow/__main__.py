"""CLI entry point for `python -m cardiflow` and `spark-submit`."""

from cardiflow.cli import main

if __name__ == "__main__":
    main()
