"""CLI entry point. Run `python -m marketpanel`, or pass this file to `spark-submit`."""

import sys

from marketpanel.cli import main

sys.exit(main())
