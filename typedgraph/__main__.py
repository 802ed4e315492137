"""Command-line entry: ``python -m typedgraph``; see ``typedgraph.plans.runs.main``."""

import sys

from typedgraph.plans.runs import main

sys.exit(main())
