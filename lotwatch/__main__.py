"""Run the CLI with ``python -m lotwatch``, or pass this file to ``spark-submit``."""

from lotwatch.cli import main

if __name__ == "__main__":
    main()
