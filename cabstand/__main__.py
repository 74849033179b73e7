"""Run with `python -m cabstand`, or pass this file to `spark-submit`."""

import sys

from cabstand.cli import main

if __name__ == "__main__":
    sys.exit(main())
