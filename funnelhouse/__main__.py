"""Command line: run a refresh, a load, a schedule replay, or any named query.

    python -m funnelhouse refresh --tables DIR [--warehouse PATH] [--run-id ID] [--now TS] [--gate]
    python -m funnelhouse ingest  --tables DIR --warehouse PATH --run-id ID [--now TS] [--cutoff TS]
    python -m funnelhouse replay  --tables DIR [--warehouse PATH]
    python -m funnelhouse query NAME --tables DIR [--output PATH] [--show N]

``--tables`` is the folder holding the Parquet tables (outreach_feed, segment_changes,
agent_accounts, campaigns). Timestamps are zoneless ``YYYY-MM-DD HH:MM:SS``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid

from funnelhouse.plans import (feed_queries, ingest_queries, quality_queries, report_queries,
                               risk_queries, star_queries)
from funnelhouse.session import build_session
from funnelhouse.sources.tables import Warehouse

QUERY_MODULES = [feed_queries, ingest_queries, quality_queries, report_queries, risk_queries, star_queries]


def _time(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def find_query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="funnelhouse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ["refresh", "ingest", "replay", "query"]:
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--warehouse")
        p.add_argument("--master")
        if name in ("refresh", "ingest"):
            p.add_argument("--run-id", default=f"run-{uuid.uuid4().hex[:12]}")
            p.add_argument("--now", default=None)
        if name == "refresh":
            p.add_argument("--gate", action="store_true")
        if name == "ingest":
            p.add_argument("--cutoff", default=None)
        if name == "query":
            p.add_argument("name")
            p.add_argument("--output")
            p.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    wh = Warehouse(spark, args.warehouse) if args.warehouse else Warehouse.new(spark, args.command)
    now = _time(getattr(args, "now", None)) or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    if args.command == "refresh":
        risk_queries.refresh(spark, args.tables, args.run_id, now, gate=args.gate, wh=wh, lead_history=True)
        print(f"warehouse: {wh.root}")
    elif args.command == "ingest":
        from funnelhouse.plans.ingest import run_ingest
        from funnelhouse.sources.feed import read_feed
        result = run_ingest(read_feed(spark, args.tables), wh, args.run_id, now, cutoff=_time(args.cutoff))
        print(result)
    elif args.command == "replay":
        from funnelhouse.plans.replay import replay_schedule
        from funnelhouse.sources.feed import read_feed
        replay_schedule(read_feed(spark, args.tables), wh).show(1000, truncate=False)
    else:
        df = find_query(args.name)(spark, args.tables)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
