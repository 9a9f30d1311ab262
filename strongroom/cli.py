"""Build and query a warehouse of staging, Data Vault and mart tables."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from strongroom import schemas
from strongroom.ingest.flatten import MissingFieldsError
from strongroom.ingest.numbered import build_page_urls
from strongroom.operators.relations import row_counts
from strongroom.plans import ingestion, layers
from strongroom.registry import get_named_queries
from strongroom.session import build_session
from strongroom.sources.database import Database
from strongroom.sources.files import PageFormat, read_line_files
from strongroom.sources.http import DEFAULT_HEADERS, HttpApi, host_of
from strongroom.sources.views import register_views
from strongroom.sources.warehouse import LAYERS, MissingTableError, Warehouse
from strongroom.streaming import jobs
from strongroom.vault import audit
from strongroom.vault.catalog import CHARACTER_VAULT, build_character_sources
from strongroom.vault.loader import Vault
from strongroom.vault.retraction import retract_run

# Failures that are about the data, and need a message rather than a stack trace.
HANDLED_ERRORS = (
    audit.IntegrityError,
    ingestion.IncompleteExtractError,
    MissingFieldsError,
    MissingTableError,
)

# Each streaming job, and the shape of the files that it reads.
STREAMS = {
    "pages": (jobs.PagesToStaging, schemas.LANDED_PAGE),
    "vault-keys": (jobs.VaultKeys, schemas.SNAPSHOT),
    "versions": (jobs.CharacterVersions, schemas.SNAPSHOT),
    "survival": (jobs.LiveSurvival, schemas.SNAPSHOT),
    "moves": (jobs.LocationMoves, schemas.SNAPSHOT),
    "fetch-health": (jobs.FetchHealth, schemas.API_RESPONSE),
}


def ingest_api(spark: SparkSession, args: Namespace) -> DataFrame:
    """Crawl a paged API into staging."""
    api = HttpApi(
        headers={**DEFAULT_HEADERS, **dict(args.header)},
        hosts=set(map(host_of, args.start_url)),
        workers=args.workers,
        requests_per_second=args.requests_per_second,
    )
    starts = spark.createDataFrame(
        list(enumerate(args.start_url, 1)), schemas.CRAWL_START
    )
    known = (
        build_page_urls(spark, args.numbered[0], int(args.numbered[1]))
        if args.numbered
        else None
    )
    warehouse = Warehouse(spark, args.warehouse)
    return ingestion.ingest_api(
        warehouse, api, starts, args.extract, args.strict, known
    )


def ingest_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace staging with the records in a folder of saved pages."""
    warehouse = Warehouse(spark, args.warehouse)
    ingestion.ingest_page_files(warehouse, args.folder, args.format, args.strict)
    return _count_staged_and_rejected(warehouse)


def ingest_extracts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace staging with the records in a folder of JSON-lines files, each one extract."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = read_line_files(spark, args.folder).withColumnRenamed("file", "batch_id")
    ingestion.ingest_extracts(warehouse, lines, args.strict)
    return _count_staged_and_rejected(warehouse)


def ingest_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a folder of JSON-lines files as one table of all their fields."""
    return ingestion.ingest_record_files(
        Warehouse(spark, args.warehouse), args.folder, args.table
    )


def load_vault(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load staging into the vault."""
    warehouse = Warehouse(spark, args.warehouse)
    return layers.refresh_vault(
        warehouse, args.load_time, args.reset, args.strict
    ).row_counts()


def retract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take one run back out of the vault, given a folder with the snapshots of the loaded runs."""
    history = build_character_sources(spark.read.parquet(args.folder))
    return retract_run(
        Vault(Warehouse(spark, args.warehouse), CHARACTER_VAULT), history, args.time
    )


def audit_vault(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check every rule on the stored vault, and fail if one is broken."""
    vault = Vault(Warehouse(spark, args.warehouse), CHARACTER_VAULT)
    audit.enforce_integrity(vault.model, vault.read_all())
    return vault.row_counts()


def build_marts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the marts from staging."""
    return layers.refresh_marts(Warehouse(spark, args.warehouse)).control_totals()


def build_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Go from a folder of saved pages to staging, a rebuilt vault and the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    return layers.build_warehouse(warehouse, args.folder, args.load_time, args.format)


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    job_type, schema = STREAMS[args.job]
    job = job_type(Warehouse(spark, args.warehouse))
    files = spark.readStream.schema(schema).parquet(
        args.folder, recursiveFileLookup=True
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer = (
        job.writer(files)
        .option("checkpointLocation", args.checkpoint)
        .trigger(**trigger)
    )
    writer.start().awaitTermination()
    return job.result()


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse's tables, named like dv.hub_species."""
    register_views(Warehouse(spark, args.warehouse), *LAYERS)
    return spark.sql(args.statement)


def export(spark: SparkSession, args: Namespace) -> None:
    """Copy a table into a relational database, under the same layer and name."""
    rows = Warehouse(spark, args.warehouse).table(args.layer, args.table).read()
    Database(spark, args.jdbc_url, dict(args.property)).replace_table(
        rows, args.layer, args.table
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge each table's small appends, and print the folders that are no longer used."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in warehouse.table_names(args.layer):
        table = warehouse.table(args.layer, name)
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a data folder."""
    return get_named_queries()[args.name](spark, args.data_dir)


def _count_staged_and_rejected(warehouse: Warehouse) -> DataFrame:
    tables = {"staging": warehouse.staging, "quarantine": warehouse.staging_rejects}
    return row_counts({name: table.read() for name, table in tables.items()})


def _name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_KEY_VALUE_ARG_OPTIONS = {
    "action": "append",
    "default": [],
    "type": _name_and_value,
    "metavar": "NAME=VALUE",
}

# Arguments that several commands take.
_SHARED_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "folder": {"help": "the folder to read"},
    "layer": {"choices": LAYERS},
    "--format": {
        "choices": get_args(PageFormat),
        "default": "json",
        "help": "of the page files",
    },
    "--strict": {"action": "store_true", "help": "fail instead of quarantining"},
    "--load-time": {"type": datetime.fromisoformat, "help": "in UTC; now by default"},
}


def build_parser() -> ArgumentParser:
    """The parser. ``@FILE`` reads arguments from a file, which keeps secrets out of ``ps``."""
    parser = ArgumentParser(
        "strongroom", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument("--rows", type=int, default=20, help="result rows to print")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *shared: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for argument in shared:
            added.add_argument(argument, **_SHARED_ARGUMENTS[argument])
        return added

    crawl = command(ingest_api, "warehouse", "--strict")
    crawl.add_argument("start_url", nargs="+", help="the first page of each feed")
    crawl.add_argument(
        "--extract", help="a name under which a stopped crawl can be resumed"
    )
    crawl.add_argument("--numbered", nargs=2, metavar=("URL_WITH_{page}", "PAGES"))
    crawl.add_argument("--header", **_KEY_VALUE_ARG_OPTIONS)
    crawl.add_argument("--workers", type=int, default=HttpApi.workers)
    crawl.add_argument(
        "--requests-per-second", type=float, default=HttpApi.requests_per_second
    )

    command(ingest_pages, "warehouse", "folder", "--format", "--strict")
    command(ingest_extracts, "warehouse", "folder", "--strict")
    command(ingest_records, "warehouse", "folder").add_argument(
        "--table", default="records"
    )
    load = command(load_vault, "warehouse", "--load-time", "--strict")
    load.add_argument(
        "--reset", action="store_true", help="discard the vault's history"
    )
    retraction = command(retract, "warehouse", "folder")
    retraction.add_argument(
        "time", type=datetime.fromisoformat, help="the run's load time, in UTC"
    )
    command(audit_vault, "warehouse")
    command(build_marts, "warehouse")
    command(build_all, "warehouse", "folder", "--format", "--load-time")

    streaming = command(stream, "warehouse", "folder")
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--checkpoint", required=True, help="a shared folder for its progress"
    )
    streaming.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )

    command(sql, "warehouse").add_argument("statement")
    copy = command(export, "warehouse", "layer")
    copy.add_argument("table")
    copy.add_argument("jdbc_url")
    copy.add_argument("--property", **_KEY_VALUE_ARG_OPTIONS)
    command(compact, "warehouse", "layer")

    named = command(query)
    purposes = {
        name: run.__doc__.splitlines()[0] for name, run in get_named_queries().items()
    }
    named.formatter_class = RawDescriptionHelpFormatter
    named.epilog = "\n".join(
        f"{name}\n    {purpose}" for name, purpose in purposes.items()
    )
    named.add_argument(
        "name", choices=purposes, metavar="NAME", help="one of the queries below"
    )
    named.add_argument("data_dir", help="a folder of Parquet tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or write its result."""
    args = build_parser().parse_args(argv)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except HANDLED_ERRORS as refusal:
        raise SystemExit(f"{type(refusal).__name__}: {refusal}") from refusal
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
