"""Entry point for `python -m feeworth` and spark-submit."""

from feeworth.cli import main

if __name__ == "__main__":
    main()
