"""Run a corpus plan on a data directory and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from order_insights.errors import DataError
from order_insights.llm import plans
from order_insights.session import build_session
from order_insights.sources.storage import child
from order_insights.sources.tables import write_table

PLANS = {
    name: plan
    for name, plan in inspect.getmembers(plans, inspect.isfunction)
    if plan.__module__ == plans.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested plan and return the exit status."""
    options = _build_parser().parse_args(argv)
    plan = PLANS[options.plan]
    writes_files = "output_dir" in inspect.signature(plan).parameters
    plan_args = (
        [options.data_dir, options.output_dir] if writes_files else [options.data_dir]
    )
    try:
        write_table(
            plan(build_session(), *plan_args), child(options.output_dir, options.plan)
        )
    except (DataError, OSError) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=f"python -m {__package__}",
        description=__doc__,
        epilog="\n".join(f"{name}: {plan.__doc__}" for name, plan in PLANS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=PLANS, metavar="plan", help="one of those listed below"
    )
    parser.add_argument("data_dir", help="holds the plan's tables as <name>.parquet")
    parser.add_argument("output_dir", help="gets the result, under the plan's name")
    return parser


if __name__ == "__main__":
    sys.exit(main())
