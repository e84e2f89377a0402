"""Run one query by name and write its result.

    python -m tickflow QUERY DATA_DIR [--out PATH] [--format parquet|json] [--show N]

QUERY is any function of ``tickflow.plans.queries`` or ``tickflow.streaming.queries``;
DATA_DIR holds the tables as ``<name>.parquet``. Jobs that publish or store results
write them under the session's ``spark.checkpoint.dir``, which must be set (for
example with ``--conf spark.checkpoint.dir=...`` through spark-submit).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickflow.plans import queries as batch_queries
from tickflow.streaming import queries as streaming_queries


def catalog() -> dict:
    names = {}
    for module in (batch_queries, streaming_queries):
        for name in module.__all__:
            names[name] = getattr(module, name)
    return names


def main(argv=None) -> int:
    known = catalog()
    parser = argparse.ArgumentParser(prog="python -m tickflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(known))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tickflow {args.query}").getOrCreate()
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = known[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
