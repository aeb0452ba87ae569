"""Command line for the scheduled runs.

    python -m custodylink admission --tables DIR --out DIR --ledger DIR
    python -m custodylink stream    --tables DIR --out DIR --ledger DIR --envelopes DIR
    python -m custodylink tick      --tables DIR --out DIR --ledger DIR --as-of 2024-04-01T00:00 [--tier short]
    python -m custodylink publish   --tables DIR --out DIR --ledger DIR
    python -m custodylink resync    --tables DIR --out DIR --ledger DIR --as-of 2024-04-01T00:00
    python -m custodylink custody   --tables DIR --out DIR --ledger DIR
    python -m custodylink expiry    --tables DIR --out DIR --ledger DIR --as-of 2024-04-15T00:00
    python -m custodylink reports   --tables DIR --out DIR --ledger DIR --as-of 2024-04-01T00:00 [--prison MDI --created-after 2024-03-01]
    python -m custodylink replay    --tables DIR --out DIR --ledger DIR --dead-letters DIR [--purge]

Spark settings (master, checkpoint folder, partitions) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timedelta

from custodylink.plans import runs
from custodylink.policy import Policy
from custodylink.session import build_session


BOUNDS = ("processed_after", "processed_before", "created_after", "created_before")


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="custodylink")
    parser.add_argument("run", choices=["admission", "stream", "tick", "publish", "resync", "custody", "expiry", "reports", "replay"])
    parser.add_argument("--tables", required=True, help="folder of input tables")
    parser.add_argument("--out", required=True, help="folder for this run's outputs")
    parser.add_argument("--ledger", required=True, help="folder of the ledger and what else runs keep")
    parser.add_argument("--as-of", type=datetime.fromisoformat, help="tick time, zone-free")
    parser.add_argument("--tier", choices=["short", "medium", "long"], help="retry tier for a tick")
    parser.add_argument("--hold-back-minutes", type=int, default=60)
    parser.add_argument("--allowed", default="", help="comma-separated prison codes; empty allows all")
    parser.add_argument("--dead-letters", help="dead-letter folder to replay")
    parser.add_argument("--purge", action="store_true", help="purge the dead letters instead of replaying")
    parser.add_argument("--envelopes", help="folder where envelope files arrive, for stream")
    parser.add_argument("--prison", help="only this prison, for reports")
    parser.add_argument("--event-type", help="only this event type, for the processed report")
    for bound in BOUNDS:
        parser.add_argument(f"--{bound.replace('_', '-')}", type=datetime.fromisoformat, help="bound of the reports, exclusive")
    args = parser.parse_args(argv)

    policy = Policy(
        allowed=tuple(code for code in args.allowed.split(",") if code),
        hold_back=timedelta(minutes=args.hold_back_minutes),
    )
    spark = build_session()
    if args.run == "admission":
        result = runs.run_admission(spark, args.tables, args.out, args.ledger, policy)
    elif args.run == "stream":
        runs.run_stream(spark, args.tables, args.envelopes, args.out, args.ledger, policy).awaitTermination()
        return args.ledger
    elif args.run == "tick":
        result = runs.run_tick(spark, args.tables, args.out, args.ledger, args.as_of, args.tier, policy)
    elif args.run == "publish":
        result = runs.run_publish(spark, args.out, args.ledger)
    elif args.run == "resync":
        result = runs.run_resync(spark, args.tables, args.out, args.ledger, args.as_of, policy)
    elif args.run == "custody":
        result = runs.run_custody_sync(spark, args.tables, args.out, args.ledger)
    elif args.run == "expiry":
        result = runs.run_expiry(spark, args.tables, args.out, args.ledger, args.as_of)
    elif args.run == "reports":
        result = runs.run_reports(spark, args.tables, args.out, args.ledger, args.as_of, policy.sla_days,
                                  location_id=args.prison, event_type=args.event_type,
                                  **{bound: getattr(args, bound) for bound in BOUNDS})
    else:
        result = runs.run_replay(spark, args.tables, args.dead_letters, args.out, args.ledger, args.purge, policy)
    print(result.root)
    return result.root


if __name__ == "__main__":
    main()
