"""Command line: list the table queries, run one, or start a streaming job.

    python -m shopflow list
    python -m shopflow run top_seller_job --tables /data/tables --out /data/out/top
    python -m shopflow stream page_view_export --landing /landing/page_views \\
        --out /export/run-1 --checkpoint /checkpoints/export

``run`` writes the result as Parquet (or shows it without ``--out``).
``stream`` runs until the landing folder is drained unless ``--continuous``.
"""

from __future__ import annotations

import argparse
import sys

from shopflow.catalog import table_queries
from shopflow.session import build_session

STREAMS = ["page_view_export", "payment_validation", "abandoned_carts", "top_sellers",
           "sessions", "latest_address", "address_history", "stream_monitor", "replay"]


def _stream(args, spark) -> None:
    from shopflow.sources.tables import read_table
    from shopflow.streaming import jobs, sessions
    from shopflow.streaming.io import landing_stream

    trigger = {"processingTime": args.interval} if args.continuous else {"availableNow": True}
    table = {"page_view_export": "page_views", "payment_validation": "payments",
             "abandoned_carts": "cart_events", "top_sellers": "transactions",
             "sessions": "user_events", "latest_address": "address_updates",
             "address_history": "address_updates", "stream_monitor": "raw_messages",
             "replay": args.table or "page_views"}[args.job]
    src = landing_stream(spark, args.landing, table,
                         max_files_per_trigger=1 if args.job == "replay" else None,
                         recursive=args.recursive)
    ck, out = args.checkpoint, args.out
    if args.job == "page_view_export":
        q = jobs.start_page_view_export(src, out, ck, trigger)
    elif args.job == "payment_validation":
        q = jobs.start_payment_validation(src, ck, path=out, trigger=trigger)
    elif args.job == "abandoned_carts":
        q = jobs.start_abandoned_carts(src, ck, path=out, trigger=trigger)
    elif args.job == "top_sellers":
        q = jobs.start_top_sellers(src, read_table(spark, args.tables, "products"), ck,
                                   path=out, trigger=trigger)
    elif args.job == "sessions":
        q = sessions.start_sessions(src, read_table(spark, args.tables, "session_seeds"), out, ck,
                                trigger=trigger)
    elif args.job == "latest_address":
        q = jobs.start_latest_address(src, out, ck, trigger)
    elif args.job == "address_history":
        q = jobs.start_address_history(src, out, ck, trigger)
    elif args.job == "stream_monitor":
        q = jobs.start_stream_monitor(src, out, ck, trigger=trigger)
    else:
        q = jobs.start_replay(src, out, ck, trigger)
    q.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopflow")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--master")
    st = sub.add_parser("stream")
    st.add_argument("job", choices=STREAMS)
    st.add_argument("--landing", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--tables", help="folder with products / session_seeds")
    st.add_argument("--table", help="table name of the replayed files")
    st.add_argument("--recursive", action="store_true",
                    help="also read files in sub-folders of the landing folder")
    st.add_argument("--continuous", action="store_true")
    st.add_argument("--interval", default="10 seconds")
    st.add_argument("--master")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name, fn in table_queries().items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(master=args.master)
    if args.cmd == "run":
        queries = table_queries()
        if args.query not in queries:
            print(f"unknown query {args.query!r}; see `python -m shopflow list`", file=sys.stderr)
            return 2
        df = queries[args.query](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return 0
    _stream(args, spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
