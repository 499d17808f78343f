"""Command line for the maintenance and search jobs.

    python -m seqdex build --landing landing/ --index index/ [--quarantine bad/] [--buckets 256]
    python -m seqdex append-month --landing landing/ --index index/
    python -m seqdex append-since --landing landing/ --index index/ [--mark 2026-07-01]
    python -m seqdex refresh --feed feed/ --landing landing/ --index index/ --as-of 2026-10-31 --delivery feed
    python -m seqdex backfill --feed feed/ --landing landing/ --start 2015-01-01 --as-of 2026-10-31 --delivery feed
    python -m seqdex search --index index/ --players players/ --types FF,FF \\
        --outcomes called_strike,hit_into_play --start 2024-01-01 --end 2025-12-31 --out matches/
    python -m seqdex batch-search --index index/ --requests requests/ --out answers/ [--match inside]
    python -m seqdex validate --index index/ [--out broken/]
    python -m seqdex report --index index/

Paths are anything Spark can read or write; ``landing/`` may also hold files
named by month.  ``--delivery`` names what is landed: landing it again replaces
it, and leaves other deliveries.  ``--buckets`` says over how many folders a new
index deals a season's games.  ``--match`` finds requests as whole at-bats (default), ``inside``
longer ones, or ``near`` ones that differ in few pitches.  Without types and outcomes, ``search`` looks for three
called strikes on four-seam fastballs; without dates, in the two years up to the
index's latest game.  Reports are printed; search
results are written as Parquet when ``--out`` is given, else shown.
"""

from __future__ import annotations

import argparse

from seqdex.operators import reports, run_search, search
from seqdex.plans import upserts
from seqdex.plans.search_jobs import search_recent
from seqdex.session import build_session
from seqdex.sources.pitch_files import read_pitch_table
from seqdex.sources.seasons import read_seasons, scan_seasons


MATCHES = {"whole": search.batch_search, "inside": run_search.search_pitch_runs, "near": run_search.search_near_matches}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m seqdex")
    p.add_argument("--master", default=None, help="Spark master; default: the environment's")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("build", "append-month", "append-since"):
        c = sub.add_parser(name)
        c.add_argument("--landing", required=True)
        c.add_argument("--index", required=True)
        if name == "build":
            c.add_argument("--quarantine", default=None, help="folder for unreadable files' names and unusable rows")
            c.add_argument("--buckets", type=int, default=None)
        if name == "append-since":
            c.add_argument("--mark", default=None)
    c = sub.add_parser("refresh")
    for a in ("--feed", "--landing", "--index", "--as-of", "--delivery"):
        c.add_argument(a, required=True)
    c = sub.add_parser("backfill")
    for a in ("--feed", "--landing", "--start", "--as-of", "--delivery"):
        c.add_argument(a, required=True)
    c = sub.add_parser("search")
    for a in ("--index", "--players"):
        c.add_argument(a, required=True)
    for a, b in (("--types", "--outcomes"), ("--start", "--end")):
        c.add_argument(a, default=None, help=f"with {b}; see above for the default")
        c.add_argument(b, default=None)
    c.add_argument("--out", default=None)
    c = sub.add_parser("batch-search")
    for a in ("--index", "--requests"):
        c.add_argument(a, required=True)
    c.add_argument("--match", choices=MATCHES, default="whole")
    c.add_argument("--out", default=None)
    c = sub.add_parser("validate")
    c.add_argument("--index", required=True)
    c.add_argument("--out", default=None)
    c = sub.add_parser("report")
    c.add_argument("--index", required=True)
    return p


def _emit(df, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    cmd = args.command
    if cmd == "build":
        report = upserts.build_index(spark, args.landing, args.index, args.quarantine, args.buckets)
        if report is None:
            print("nothing landed")
        else:
            report.show()
    elif cmd in ("append-month", "append-since"):
        job = upserts.append_by_month if cmd == "append-month" else upserts.append_since
        extra = {"mark": args.mark} if cmd == "append-since" else {}
        report = job(spark, args.landing, args.index, **extra)
        print("no index yet" if report is None else report.collect())
    elif cmd == "refresh":
        feed = read_pitch_table(spark, args.feed)
        report = upserts.refresh(spark, feed, args.landing, args.index, args.as_of, args.delivery)
        print("no index yet" if report is None else report.collect())
    elif cmd == "backfill":
        upserts.backfill(spark, read_pitch_table(spark, args.feed), args.landing, args.start, args.as_of, args.delivery)
    elif cmd == "search":
        for a, b in (("types", "outcomes"), ("start", "end")):
            if (getattr(args, a) is None) != (getattr(args, b) is None):
                raise SystemExit(f"--{a} and --{b} go together")
        types, outcomes = ((args.types.split(","), args.outcomes.split(",")) if args.types is not None
                           else map(list, zip(*search.FIRST_REQUEST)))
        if args.start is None:
            hits = search_recent(spark, args.index, types, outcomes)
        else:
            index = scan_seasons(spark, args.index, args.start, args.end)
            hits = search.search(index, types, outcomes, args.start, args.end)
        _emit(search.enrich_matches(hits, spark.read.parquet(args.players)), args.out)
    elif cmd == "batch-search":
        _emit(MATCHES[args.match](read_seasons(spark, args.index), spark.read.parquet(args.requests)), args.out)
    elif cmd == "validate":
        _emit(reports.validate_index(read_seasons(spark, args.index)), args.out)
    elif cmd == "report":
        index = read_seasons(spark, args.index)
        reports.season_counts(index).orderBy("game_year").show(100)
        reports.approx_distinct_sequences(index).orderBy("game_year").show(100)
        reports.top_sequences_per_season(reports.sequence_frequency(index)).orderBy(
            "game_year", "rank").show(200, truncate=False)


if __name__ == "__main__":
    main()
