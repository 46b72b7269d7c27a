"""Command-line interface. Commands exit with status 1 on an error or a failed check."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from feedgate.contracts.inventory import find_problems
from feedgate.contracts.loading import MetadataFolder
from feedgate.contracts.model import Contract
from feedgate.contracts.starters import Deployment
from feedgate.errors import ContractError, Outage, WriteRefused
from feedgate.monitoring.impact import compare_validation_results
from feedgate.operators.validation import Validator
from feedgate.plans.archive import archive_leftovers
from feedgate.plans.ingest import RUN_MODES, run
from feedgate.plans.layers import Layer, Layers
from feedgate.plans.reload import reload_from_archive
from feedgate.plans.reports import write_reports
from feedgate.plans.reprocess import purge_abandoned, rebuild, replay_quarantine
from feedgate.plans.results import DatasetResult, IngestionError
from feedgate.plans.setup import set_up
from feedgate.profiling.drafting import draft_contract
from feedgate.session import build_session
from feedgate.sources.folders import FolderLanding
from feedgate.storage.catalog import CatalogStore
from feedgate.storage.folders import DEFAULT_MERGE_BUCKETS, FolderStore, FolderTable
from feedgate.storage.tables import Store

_OPTIONS = {
    "metadata": {"required": True, "help": "folder with one JSON contract per dataset"},
    "rule-kinds": {
        "type": pkgutil.resolve_name,
        "help": "custom rule kinds, as module:MAPPING",
    },
    "mount": {
        "default": "",
        "help": "prefix for the landing and archive paths of contracts",
    },
    "dataset": {"required": True, "help": "name of a dataset"},
    "draft": {
        "required": True,
        "help": "a contract file, relative to the metadata folder",
    },
    "table": {
        "required": True,
        "help": "name of a table, such as lake.intake.customer_bronze",
    },
    "landing-root": {
        "default": Deployment.landing_root,
        "help": "parent of the landing folders",
    },
    "archive-root": {
        "default": Deployment.archive_root,
        "help": "parent of the archive folders",
    },
    "catalog": {
        "default": Deployment.catalog,
        "help": "catalog of the datasets' tables",
    },
    "schema": {"default": Deployment.schema, "help": "schema of the datasets' tables"},
    "target": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAMED", "USED"),
        "help": "keep the catalog tables of one schema, such as lake.intake, in another",
    },
    "merge-buckets": {
        "type": int,
        "default": DEFAULT_MERGE_BUCKETS,
        "help": "of merged folders",
    },
}
_CONTRACT_OPTIONS = ("metadata", "rule-kinds")
_DEPLOYMENT_OPTIONS = ("landing-root", "archive-root", "catalog", "schema")


@dataclass(frozen=True)
class _CommandContext:
    """The Spark session and parsed options, with factory methods for command dependencies."""

    spark: SparkSession
    options: argparse.Namespace

    def metadata(self) -> MetadataFolder:
        return MetadataFolder.read(self.spark, self.options.metadata)

    def contracts(self, dataset: str | None = None) -> list[Contract]:
        return self.metadata().contracts(dataset, self.options.rule_kinds)

    def landing(self) -> FolderLanding:
        return FolderLanding(self.spark, self.options.mount)

    def store(self) -> Store:
        opts = self.options
        if opts.namespace:
            return CatalogStore(
                self.spark, opts.namespace, opts.table_format, dict(opts.target)
            )
        return FolderStore(self.spark, opts.store, merge_buckets=opts.merge_buckets)

    def layers(self) -> Layers:
        (contract,) = self.contracts(self.options.dataset)
        return Layers(contract, self.store())

    def deployment(self) -> Deployment:
        opts = self.options
        return Deployment(
            opts.landing_root, opts.archive_root, opts.catalog, opts.schema
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        return (
            0
            if options.command(_CommandContext(spark or build_session(), options))
            else 1
        )
    except (ContractError, FileNotFoundError, Outage, WriteRefused) as error:
        print(error, file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feedgate", description="Ingest file feeds by contract."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Callable[[_CommandContext], bool],
        *options: str,
        has_store: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        if has_store:
            store_group = subparser.add_mutually_exclusive_group(required=True)
            store_group.add_argument(
                "--store", help="keep tables as Parquet folders below this one"
            )
            store_group.add_argument(
                "--namespace", help="use the catalog; system tables go here"
            )
            subparser.add_argument(
                "--table-format", default="parquet", help="of catalog tables"
            )
            for option in ("target", "merge-buckets"):
                subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("setup", _setup, "metadata", *_DEPLOYMENT_OPTIONS)
    add_command(
        "draft", _draft, "dataset", "mount", *_DEPLOYMENT_OPTIONS, has_store=False
    )
    add_command("check", _check, *_CONTRACT_OPTIONS, has_store=False)
    run_parser = add_command("run", _run, *_CONTRACT_OPTIONS, "mount")
    run_parser.add_argument("--mode", choices=RUN_MODES, default="ALL", type=str.upper)
    run_parser.add_argument(
        "--dataset", default="", help="the dataset to load in mode ONE"
    )
    run_parser.add_argument(
        "--archive", action=argparse.BooleanOptionalAction, default=True
    )
    run_parser.add_argument(
        "--stop-on-failure", action="store_true", help="end at a bad file"
    )
    add_command("archive", _archive, *_CONTRACT_OPTIONS, "mount")
    add_command("report", _report, *_CONTRACT_OPTIONS, "mount")
    add_command("preview", _preview, *_CONTRACT_OPTIONS, "dataset", "draft")
    add_command("rebuild", _rebuild, *_CONTRACT_OPTIONS, "dataset")
    add_command("reload", _reload, *_CONTRACT_OPTIONS, "dataset", "mount")
    add_command("replay", _replay, *_CONTRACT_OPTIONS, "dataset")
    add_command("purge", _purge, *_CONTRACT_OPTIONS, "dataset")
    add_command("compact", _compact, "table")
    return parser


def _setup(call: _CommandContext) -> bool:
    """Create any missing system tables and starter contracts."""
    _print_json_lines(
        [asdict(set_up(call.store(), call.options.metadata, call.deployment()))]
    )
    return True


def _draft(call: _CommandContext) -> bool:
    """Print a draft contract inferred from the files in a new dataset's landing folder."""
    draft = draft_contract(call.landing(), call.options.dataset, call.deployment())
    if draft is None:
        raise FileNotFoundError(
            f"The landing folder of {call.options.dataset} holds no records"
        )
    print(json.dumps(draft.document, indent=2, ensure_ascii=False))
    print(
        f"{draft.valid_count} of {draft.record_count} records are valid",
        file=sys.stderr,
    )
    return True


def _check(call: _CommandContext) -> bool:
    """List problems in all contracts and drafts, and validate the active contracts' rules."""
    findings = sorted(find_problems(call.metadata(), call.options.rule_kinds).collect())
    _print_json_lines(finding.asDict() for finding in findings)
    for contract in call.contracts():
        Validator(contract.rules).check_fits(contract, call.spark)
    return all(finding.problem == "OK" for finding in findings)


def _run(call: _CommandContext) -> bool:
    """Ingest pending files for one or all datasets."""
    options = call.options
    try:
        results = run(
            call.metadata(),
            call.landing(),
            call.store(),
            mode=options.mode,
            dataset=options.dataset,
            archive=options.archive,
            stop_on_failure=options.stop_on_failure,
            extra_kinds=options.rule_kinds,
        )
    except IngestionError as error:
        results = error.results
    return _print_results(results)


def _archive(call: _CommandContext) -> bool:
    """Archive processed files that are still in the landing area."""
    return _print_results(
        archive_leftovers(call.contracts(), call.landing(), call.store())
    )


def _report(call: _CommandContext) -> bool:
    """Refresh the monitoring report tables in the store."""
    tables = write_reports(call.contracts(), call.landing(), call.store())
    _print_json_lines(
        {"table": name, "rows": report.count()} for name, report in tables.items()
    )
    return True


def _preview(call: _CommandContext) -> bool:
    """Show the stored rows whose validation result would change under a draft contract."""
    layers = call.layers()
    draft = call.metadata().draft(call.options.draft, call.options.rule_kinds)
    Validator(draft.rules).check_fits(draft, call.spark)
    diff_df = compare_validation_results(
        layers.committed()[Layer.BRONZE], layers.contract, draft
    )
    _print_json_lines(row.asDict() for row in diff_df.toLocalIterator())
    return True


def _rebuild(call: _CommandContext) -> bool:
    """Rebuild a dataset's Silver and Quarantine tables from Bronze using its current contract."""
    rebuild(call.layers())
    return True


def _replay(call: _CommandContext) -> bool:
    """Release quarantined rows that pass the dataset's current contract."""
    replay_quarantine(call.layers())
    return True


def _reload(call: _CommandContext) -> bool:
    """Reload a dataset's archived files using its corrected contract."""
    return _print_results([reload_from_archive(call.layers(), call.landing())])


def _purge(call: _CommandContext) -> bool:
    """Rewrite a dataset's tables to remove rows from uncommitted load attempts."""
    purge_abandoned(call.layers())
    return True


def _compact(call: _CommandContext) -> bool:
    """Compact a table's small files and list the superseded folders."""
    table = call.store().table(call.options.table)
    table.compact()
    if isinstance(table, FolderTable):
        _print_json_lines(
            {"superseded": folder} for folder in table.superseded_folders()
        )
    return True


def _print_results(results: Sequence[DatasetResult]) -> bool:
    _print_json_lines(map(asdict, results))
    return not any(result.first_failure for result in results)


def _print_json_lines(records: Iterable[dict]) -> None:
    for record in records:
        print(json.dumps(record, ensure_ascii=False))
