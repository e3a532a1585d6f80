"""Run one job from the command line.

    python -m touchline history.season_tier_ratings /data/football --show 20
    python -m touchline stored.merge_season_tables /data/football
    python -m touchline extracted.current_season_table /data/football --out /data/out/table

JOB is ``<module>.<function>`` of ``touchline.plans``; ROOT is the table folder. The
result is shown (``--show N`` rows) or written as Parquet (``--out PATH``).
"""

from __future__ import annotations

import argparse
import importlib

from touchline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m touchline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> of touchline.plans, e.g. history.season_points")
    parser.add_argument("root", help="table folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: the environment's")
    args = parser.parse_args(argv)
    module, _, function = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"touchline.plans.{module}"), function)
    spark = build_session(args.master)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
