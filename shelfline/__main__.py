"""CLI entry point for ``python -m shelfline`` and ``spark-submit``."""

from shelfline.cli import main

raise SystemExit(main())
