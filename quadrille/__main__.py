"""Command-line entry point for running an export from a JSON configuration."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from quadrille.operators.geometry import set_srid
from quadrille.plans.configured import ExportSize, run_config


def _parse_table_argument(argument: str) -> tuple[str, str]:
    name, _, path = argument.partition("=")
    if not path:
        raise argparse.ArgumentTypeError("expected NAME=PATH")
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quadrille", description="Build a tile set from a grid table."
    )
    parser.add_argument("config", type=Path, help="the JSON configuration")
    parser.add_argument(
        "output", help="the folder that receives tiles, metadata and quarantine"
    )
    parser.add_argument(
        "--table",
        type=_parse_table_argument,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a table in Parquet",
    )
    parser.add_argument(
        "--srid",
        type=int,
        help="the coordinate system of those tables, in place of an srid column",
    )
    parser.add_argument(
        "--tolerance",
        type=float,
        default=0,
        help="the share by which cells may be out of square",
    )
    parser.add_argument(
        "--replace", action="store_true", help="supersede an existing tile table"
    )
    return parser


def _run_export(args: argparse.Namespace) -> ExportSize:
    config_text = args.config.read_text(encoding="utf-8")
    spark = (
        SparkSession.builder.appName("quadrille")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    tables = {name: spark.read.parquet(path) for name, path in args.table}
    if args.srid is not None:
        tables = {name: set_srid(df, args.srid) for name, df in tables.items()}
    return run_config(
        spark, config_text, args.output, tables, args.replace, tolerance=args.tolerance
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one export. Exit with status 1 on an invalid configuration, a missing table or an existing output."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quadrille").setLevel(logging.INFO)
    try:
        size = _run_export(args)
    except (OSError, ValueError, AnalysisException) as error:
        parser.exit(1, f"quadrille: {error}\n")
    print(f"{size.levels} levels, {size.cells} cells, {size.tiles} tiles")


if __name__ == "__main__":
    main()
