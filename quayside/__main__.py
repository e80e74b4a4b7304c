"""Command-line runner for load and stream specs.

    python -m quayside load SPEC.yaml          # full or incremental load, by the spec
    python -m quayside stream SPEC.yaml        # stream a topic into bronze until stopped
    python -m quayside state STATE_PATH        # latest recorded run per job

A spec with an ``incremental`` block runs an incremental load (appending from
the target's mark); without one it runs a full load (mode from the target).
The session comes from the environment (``spark-submit`` settings).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from quayside.plans import loads
from quayside.plans.spec import load_spec_from_yaml, stream_spec_from_yaml
from quayside.streaming.bronze import run_to_completion, start_stream


def run_load(spark: SparkSession, spec_path: str) -> dict:
    spec = load_spec_from_yaml(spec_path)
    if spec.incremental is not None:
        result = loads.incremental_load(spark, spec)
    else:
        result = loads.full_load(spark, spec)
    return {
        "job": spec.job,
        "rows": result.rows,
        "clock": result.clock.isoformat(),
        "mark": result.mark.value.isoformat() if result.mark else None,
        "mark_origin": result.mark.origin if result.mark else None,
        "target": spec.target.path,
    }


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quayside")
    sub = parser.add_subparsers(dest="command", required=True)
    p_load = sub.add_parser("load", help="run the load a spec describes")
    p_load.add_argument("spec")
    p_stream = sub.add_parser("stream", help="run the stream a spec describes")
    p_stream.add_argument("spec")
    p_stream.add_argument("--available-now", action="store_true", help="stop once everything there is has been read")
    p_state = sub.add_parser("state", help="show the latest recorded run per job")
    p_state.add_argument("state_path")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName("quayside").getOrCreate()
    if args.command == "load":
        print(json.dumps(run_load(spark, args.spec)))
    elif args.command == "stream":
        run_to_completion(start_stream(spark, stream_spec_from_yaml(args.spec), args.available_now))
    else:
        for row in loads.latest_load_state(spark, args.state_path).collect():
            print(json.dumps({k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in row.asDict().items()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
