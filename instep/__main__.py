"""Entry point for ``python -m instep``."""

from instep.cli import main

raise SystemExit(main())
