"""Command line: run one job file to file.

    python -m textstats word-frequencies INPUT OUTPUT --stop-list FILE
    python -m textstats top-words INPUT OUTPUT --stop-list FILE
    python -m textstats length-by-initial INPUT OUTPUT --stop-list FILE --single-file

Exits with status 0 when the output is complete and 1 on any error (missing
input or stop list, existing output folder).
"""

from __future__ import annotations

import argparse
import sys

from textstats.plans.files import JOBS
from textstats.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="textstats", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="input file, folder or glob")
    parser.add_argument("output", help="output folder; must not exist")
    parser.add_argument("--stop-list", help="stop-list file, one entry per line (default: built-in list)")
    parser.add_argument("--single-file", action="store_true", help="write one output file")
    args = parser.parse_args(argv)
    spark = build_session("textstats-" + args.job)
    try:
        job = JOBS[args.job]
        kwargs = {"stop_list_path": args.stop_list}
        if args.job != "top-words":
            kwargs["single_file"] = args.single_file
        job(spark, args.input, args.output, **kwargs)
    except Exception as exc:  # report any failure as an exit status, like a batch job
        print(f"textstats: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
