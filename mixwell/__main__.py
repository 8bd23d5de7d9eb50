"""Entry point for ``python -m mixwell`` and ``spark-submit``."""

from mixwell.cli import main

raise SystemExit(main())
