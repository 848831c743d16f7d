"""Manage the warehouse, run loads, and run individual jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from spinmart.errors import OperationRejectedError
from spinmart.incremental import erasure
from spinmart.plans import runs, upkeep
from spinmart.quality.differences import diff_star_tables
from spinmart.registry import all_jobs
from spinmart.session import get_session
from spinmart.sources import files, mapping
from spinmart.streaming import loads
from spinmart.streaming.runner import StreamTarget
from spinmart.warehouse import export, inventory, lifecycle
from spinmart.warehouse.model import EVENT_STG
from spinmart.warehouse.staging import LOG_FEED
from spinmart.warehouse.store import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, exiting with the error message if it is rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spinmart").setLevel(logging.INFO)
    try:
        args.command(args)
    except OperationRejectedError as exc:
        raise SystemExit(str(exc)) from exc


def _create(args: argparse.Namespace) -> None:
    """Create missing tables, leaving existing ones unchanged."""
    created = lifecycle.create_tables(_get_warehouse(args), args.track_loads)
    print("created:", ", ".join(created) or "nothing")


def _reset(args: argparse.Namespace) -> None:
    """Drop the seven tables and their data, then recreate them empty."""
    lifecycle.reset(_get_warehouse(args), args.track_loads)


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild the warehouse from raw files."""
    warehouse = _get_warehouse(args)
    runs.full_refresh(warehouse, _get_input_batch(args), args.strict, args.track_loads)
    _print_counts(warehouse)


def _load(args: argparse.Namespace) -> None:
    """Append raw files to staging, then append all rows derived from staging to the star schema."""
    warehouse = _get_warehouse(args)
    if args.run_id:
        runs.restartable_run(
            warehouse, _get_input_batch(args), args.run_id, args.strict, args.stop_after
        )
    elif args.stop_after:
        raise SystemExit("--stop-after needs a --run-id by which to go on later")
    else:
        runs.append_run(warehouse, _get_input_batch(args), args.strict)
    _print_counts(warehouse)


def _merge(args: argparse.Namespace) -> None:
    """Append raw files to staging, then insert only new rows into the star schema."""
    warehouse = _get_warehouse(args)
    runs.merging_run(warehouse, _get_input_batch(args), args.run_id)
    _print_counts(warehouse)


def _watch(args: argparse.Namespace) -> None:
    """Stream new log files from a directory into staging, exactly once per file."""
    spark = get_session()
    target = StreamTarget(_get_warehouse(args), args.checkpoint, args.interval)
    lines = files.watch_lines(spark, args.folder, args.files_per_batch)
    loads.ingest_logs(lines, _load_log_mapping(args), target).awaitTermination()


def _erase(args: argparse.Namespace) -> None:
    """Delete rows belonging to closed accounts from every table."""
    warehouse = _get_warehouse(args)
    for result in erasure.erase_closed_accounts(warehouse, warehouse.read(EVENT_STG)):
        print(
            f"{result.table_name:24} {result.rows_deleted:>15,} rows of {result.users_deleted:,} users"
        )
    if retired_dirs := warehouse.retired_folders():
        raise SystemExit(
            "\n".join(["the erasure is complete only once you remove:", *retired_dirs])
        )


def _compact(args: argparse.Namespace) -> None:
    """Compact tables with many small files into fewer, sorted files."""
    upkeep.compact(_get_warehouse(args))


def _rollback(args: argparse.Namespace) -> None:
    """Roll back all writes from the latest named run."""
    warehouse = _get_warehouse(args)
    upkeep.roll_back_load(warehouse, args.run_id)
    _print_counts(warehouse)


def _add_columns(args: argparse.Namespace) -> None:
    """Add columns to event staging; later loads populate them from the additional JSON paths."""
    _get_warehouse(args).add_columns(EVENT_STG, dict(args.column))


def _export(args: argparse.Namespace) -> None:
    """Export the star schema as CSV files with a manifest."""
    export.export_star(_get_warehouse(args), args.folder)


def _restore(args: argparse.Namespace) -> None:
    """Restore an export into an empty star schema."""
    export.restore_star(_get_warehouse(args), args.folder)


def _diff(args: argparse.Namespace) -> None:
    """List the keys whose rows differ between two warehouses' star schemas."""
    new_warehouse = Warehouse(get_session(), args.new_database, args.new_location)
    _write_or_show(diff_star_tables(_get_warehouse(args), new_warehouse), args.output)


def _list_retired(args: argparse.Namespace) -> None:
    """List directories left by dropped or rewritten tables that need manual cleanup."""
    for directory in _get_warehouse(args).retired_folders():
        print(directory)


def _list_jobs(_args: argparse.Namespace) -> None:
    """List the jobs that can run on a dataset directory."""
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run one job on a dataset directory and show or save its result."""
    spark = get_session()
    try:
        _write_or_show(all_jobs()[args.job](spark, args.data), args.output)
    finally:
        Warehouse.drop_temporary(spark)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _load_log_mapping(args: argparse.Namespace) -> mapping.KeyMapping:
    columns = LOG_FEED.as_stored(_get_warehouse(args)).parsed_columns
    return mapping.from_file(get_session(), args.paths, columns)


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(get_session(), args.database, args.location, args.buckets)


def _get_input_batch(args: argparse.Namespace) -> runs.JsonDelivery:
    """Return the raw input batch, failing on a mistyped prefix before a refresh drops anything."""
    spark = get_session()
    for prefix in (args.logs, args.songs):
        if not files.covers_anything(spark, prefix):
            raise SystemExit(f"nothing lies under the prefix {prefix}")
    return runs.JsonDelivery(args.logs, args.songs, _load_log_mapping(args))


def _print_counts(warehouse: Warehouse) -> None:
    for table_name, row_count in inventory.count_table_rows(warehouse).items():
        print(f"{table_name:10} {row_count:>15,}")


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--database", required=True, help="the warehouse's database"
    )
    warehouse_parser.add_argument(
        "--location", help="its folder, if the catalog does not know it yet"
    )
    warehouse_parser.add_argument(
        "--buckets", type=int, help="the bucket count of new distributed tables"
    )

    tracking_parser = argparse.ArgumentParser(add_help=False)
    tracking_parser.add_argument(
        "--track-loads",
        action="store_true",
        help="allow restartable runs, merging and streams",
    )

    paths_parser = argparse.ArgumentParser(add_help=False)
    paths_parser.add_argument(
        "--paths", required=True, help="JSON file with the event columns' paths"
    )

    input_parser = argparse.ArgumentParser(add_help=False, parents=[paths_parser])
    input_parser.add_argument(
        "--logs", required=True, help="path prefix of the event logs"
    )
    input_parser.add_argument(
        "--songs", required=True, help="path prefix of the catalog files"
    )

    strict_parser = argparse.ArgumentParser(add_help=False)
    strict_parser.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder in which to save the result as Parquet"
    )

    parser = argparse.ArgumentParser(
        "spinmart", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    add_command("create", _create, warehouse_parser, tracking_parser)
    add_command("reset", _reset, warehouse_parser, tracking_parser)
    add_command(
        "refresh",
        _refresh,
        warehouse_parser,
        tracking_parser,
        input_parser,
        strict_parser,
    )
    load_parser = add_command(
        "load", _load, warehouse_parser, input_parser, strict_parser
    )
    load_parser.add_argument(
        "--run-id", help="makes the run restartable under this name"
    )
    load_parser.add_argument(
        "--stop-after", metavar="TABLE", help="pause after this table"
    )
    merge_parser = add_command("merge", _merge, warehouse_parser, input_parser)
    merge_parser.add_argument(
        "--run-id", required=True, help="a name that is new for each delivery"
    )
    watch_parser = add_command("watch", _watch, warehouse_parser, paths_parser)
    watch_parser.add_argument("--folder", required=True, help="where log files appear")
    watch_parser.add_argument(
        "--checkpoint", required=True, help="where the stream saves its progress"
    )
    watch_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    watch_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that a batch takes"
    )
    add_command("erase", _erase, warehouse_parser)
    add_command("compact", _compact, warehouse_parser)
    add_command("undo", _rollback, warehouse_parser).add_argument(
        "--run-id", required=True, help="the run's name"
    )
    widen_parser = add_command("widen", _add_columns, warehouse_parser)
    widen_parser.add_argument(
        "--column", action="append", nargs=2, metavar=("NAME", "TYPE"), default=[]
    )
    add_command("export", _export, warehouse_parser).add_argument(
        "--folder", required=True, help="a new folder"
    )
    add_command("restore", _restore, warehouse_parser).add_argument(
        "--folder", required=True, help="an export"
    )
    diff_parser = add_command("diff", _diff, warehouse_parser, output_parser)
    diff_parser.add_argument(
        "--new-database", required=True, help="the warehouse to compare with"
    )
    diff_parser.add_argument(
        "--new-location", help="its folder, if the catalog does not know it yet"
    )
    add_command("retired", _list_retired, warehouse_parser)
    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job, output_parser)
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="a data set folder, or a warehouse's folder"
    )
    return parser
