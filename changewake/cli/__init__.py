"""Command-line interface: ``python -m changewake --warehouse ROOT COMMAND``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from changewake.cli import inspecting, loading, maintaining, refreshing, reporting
from changewake.cli.commands import CheckFailed
from changewake.session import build_session
from changewake.warehouse import Warehouse


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="changewake", description="Run warehouse jobs on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--catalog-prefix", default="", help="prefix of its SQL namespaces"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (loading, refreshing, maintaining, inspecting, reporting):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check fails, so a scheduler can act on it."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log = logging.getLogger("changewake")
    log.setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(), options.pop("warehouse"), options.pop("catalog_prefix")
    )
    try:
        options.pop("run")(warehouse, **options)
    except CheckFailed as exc:
        log.error("%s", exc)
        return 1
    return 0
