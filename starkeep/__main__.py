"""CLI entry point for ``python -m starkeep`` and spark-submit."""

from starkeep.cli import main

raise SystemExit(main())
