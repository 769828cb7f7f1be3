"""Entry point for ``python -m changewake``, also usable as a ``spark-submit`` application."""

from changewake.cli import main

raise SystemExit(main())
