"""Run one query over a folder of tables and write its result.

    spark-submit tidemark/__main__.py <query> <tables_dir> <output_path> [--format parquet|csv|json]
    python -m tidemark --list

The query names are those of the ``<name>_from_tables`` functions in
``tidemark.plans``. The output path must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ["cascades", "stock", "spend", "people", "graph", "quality", "streaming"]


def available_queries() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tidemark.plans.{name}")
        for attr in dir(module):
            if attr.endswith("_from_tables"):
                found[attr[: -len("_from_tables")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.list:
        print("\n".join(sorted(queries)))
        return 0
    if not (args.query and args.tables_dir and args.output_path):
        parser.error("query, tables_dir and output_path are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")

    from tidemark.session import build_session

    spark = build_session(app_name=f"tidemark-{args.query}")
    result = queries[args.query](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output_path)
    else:
        getattr(writer, args.format)(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
