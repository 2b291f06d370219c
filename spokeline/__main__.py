"""Command-line entry point. Run `python -m spokeline JOB ...` or pass this file to spark-submit."""

import sys

from spokeline.cli import main

sys.exit(main())
