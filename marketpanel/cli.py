"""Build, maintain and query a daily equity data lake."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from marketpanel import catalog
from marketpanel.operators.periods import MonthRange
from marketpanel.plans.compaction import TARGET_FILE_BYTES, compact
from marketpanel.plans.file_delivery import deliver_files
from marketpanel.plans.ingest import PRICE_HISTORY_START
from marketpanel.plans.maintenance import backfill_months
from marketpanel.plans.migration import FACTOR_FILES, PRICE_FILES, migrate
from marketpanel.plans.publish import verify_lake
from marketpanel.plans.refresh import DailyRefresh, FileRefresh
from marketpanel.plans.transform import transform_zone
from marketpanel.session import build_session
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.landed_files import LandingZone, read_inherited_zone
from marketpanel.storage.zones import UNPROCESSED, Zone

_LOCATIONS = {
    "inputs": "folder of the input tables",
    "inherited": "inherited raw zone, with one folder per year",
    "unprocessed": "folder of the unprocessed zone",
    "processed": "folder of the processed zone",
    "target": "location of the published lake",
    "zone": "folder whose files are delivered, as an absolute path or URI",
    "dataset": "folder of a dataset that is stored by month",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketpanel").setLevel(logging.INFO)
    return options.run(options) or 0


def _refresh(options: argparse.Namespace) -> None:
    """Extract, transform and publish; resumes an interrupted run."""
    spark = build_session()
    job_cls, source_cls = (
        (FileRefresh, LandingZone) if options.landed else (DailyRefresh, Inputs)
    )
    job = job_cls(
        source_cls(spark, options.inputs),
        Zone(spark, options.unprocessed),
        Zone(spark, options.processed),
        options.target,
        options.run_date,
        options.start,
        options.rescale_factors,
    )
    stages = {"extract": job.extract, "transform": job.transform, "load": job.load}
    stages.get(options.only, job.run)()


def _transform(options: argparse.Namespace) -> None:
    """Build prices, returns and the panel from the wide sheets."""
    spark = build_session()
    transform_zone(Inputs(spark, options.inputs), Zone(spark, options.processed))


def _migrate(options: argparse.Namespace) -> None:
    """Build prices, returns and the panel from an inherited zone of wide pandas files."""
    spark = build_session()
    legacy_data = read_inherited_zone(spark, options.inherited)
    migrate(
        legacy_data, Zone(spark, options.processed), options.prices, options.factors
    )


def _deliver(options: argparse.Namespace) -> None:
    """Copy every file in a zone to the lake unchanged, and record the delivered files."""
    zone_rows = [(options.zone, options.zone_name, options.target)]
    zones = build_session().createDataFrame(
        zone_rows, ["folder", "zone_name", "target"]
    )
    deliver_files(zones, f"{options.target}/deliveries/{options.zone_name}")


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files of a dataset."""
    compact(build_session(), options.dataset, options.file_bytes)


def _backfill(options: argparse.Namespace) -> None:
    """Backfill the processed prices for a range of months."""
    spark = build_session()
    months = MonthRange(options.first, options.last)
    price_bars = Inputs(spark, options.inputs).price_bars()
    backfill_months(Zone(spark, options.processed)["prices"], price_bars, months)


def _verify(options: argparse.Namespace) -> int:
    """Compare the lake's files with its manifest; exits with 1 if they differ."""
    mismatches = verify_lake(build_session(), options.target)
    if mismatches.isEmpty():
        return 0
    mismatches.show(truncate=False)
    return 1


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query, and show its first rows or write the full result."""
    result = catalog.queries()[options.name](build_session(), options.inputs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in catalog.queries().items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def _month(text: str) -> tuple[int, int]:
    first_day = dt.datetime.strptime(text, "%Y-%m")
    return first_day.year, first_day.month


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketpanel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATIONS[location]
            )
        return subparser

    refresh = add_command(
        "refresh", _refresh, "inputs", "unprocessed", "processed", "target"
    )
    date_kwargs = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    refresh.add_argument(
        "--run-date", required=True, help="first day to leave out", **date_kwargs
    )
    refresh.add_argument(
        "--start", default=PRICE_HISTORY_START, help="first day", **date_kwargs
    )
    refresh.add_argument(
        "--only", choices=["extract", "transform", "load"], help="run one stage"
    )
    refresh.add_argument(
        "--landed",
        action="store_true",
        help="the inputs are downloaded pages, quotes and factors",
    )
    refresh.add_argument(
        "--rescale-factors",
        action="store_true",
        help="divide the panel's factors by 100 again",
    )

    add_command("transform", _transform, "inputs", "processed")

    migration = add_command("migrate", _migrate, "inherited", "processed")
    migration.add_argument(
        "--prices", default=PRICE_FILES, help="pattern of the price files"
    )
    migration.add_argument(
        "--factors", default=FACTOR_FILES, help="pattern of the factor files"
    )

    deliver = add_command("deliver", _deliver, "zone", "target")
    deliver.add_argument(
        "--zone-name", default=UNPROCESSED, help="its name in the lake"
    )

    compaction = add_command("compact", _compact, "dataset")
    compaction.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="target size"
    )

    backfill = add_command("backfill", _backfill, "inputs", "processed")
    backfill.add_argument("--first", required=True, type=_month, metavar="YYYY-MM")
    backfill.add_argument("--last", required=True, type=_month, metavar="YYYY-MM")

    add_command("verify", _verify, "target")

    query = add_command("query", _query, "inputs")
    query.add_argument(
        "name", choices=catalog.queries(), metavar="name", help="see `list`"
    )
    query.add_argument("--output", help="new folder for the result, as Parquet")

    add_command("list", _list)
    return parser
