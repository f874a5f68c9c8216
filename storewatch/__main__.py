"""Run one job over a folder of tables and write its result as Parquet.

    python -m storewatch <job> <folder> <output> [--option name=value ...]

`<job>` is the name of any job in `storewatch.plans` or
`storewatch.streaming` (for example transaction_lag_job or
lag_daily_summary); options are passed to it as keyword arguments.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import DataFrame, SparkSession

from storewatch.session import configure

MODULES = ["storewatch.plans.extraction", "storewatch.plans.maintenance",
           "storewatch.plans.jobs", "storewatch.plans.history", "storewatch.plans.versions",
           "storewatch.plans.insights", "storewatch.streaming.jobs", "storewatch.streaming.cycle"]


def jobs() -> dict:
    found = {}
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if (fn.__module__ == mod_name and list(sig.parameters)[:2] == ["spark", "base_dir"]
                    and returns_frame):
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return None if text == "None" else text


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="storewatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("output")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    options = dict(o.split("=", 1) for o in args.option)
    spark = configure(SparkSession.builder.appName(f"storewatch-{args.job}")).getOrCreate()
    df = available[args.job](spark, args.folder, **{k: _value(v) for k, v in options.items()})
    df.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
