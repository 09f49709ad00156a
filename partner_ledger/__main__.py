"""Command line: run one job over a snapshot folder.

    python -m partner_ledger show partner_status_overview /data/ledger/snapshot
    python -m partner_ledger write invoice_details /data/ledger/snapshot /data/ledger/reports/invoice_details
    python -m partner_ledger commit invoicing /data/ledger/snapshot /data/ledger/runs/2026-03-10

``show`` prints the first rows, ``write`` saves the full result as Parquet, and
``commit`` runs one of the committed monthly runs. Dates default to the run
parameters in ``partner_ledger.rules``; pass ``--as-of`` / ``--run-ts`` to change them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from partner_ledger.plans import jobs, monthly
from partner_ledger.session import build_session

COMMITS = {
    "invoicing": monthly.run_invoicing, "payments": monthly.run_payments, "alerts": monthly.run_alerts,
    "intake": monthly.run_intake, "verification": monthly.run_verification, "reports": monthly.run_reports,
    "reminders": monthly.run_reminders, "traffic": monthly.run_traffic_import,
    "requests": monthly.run_request_changes, "close": monthly.close_month,
}


def _job(name: str):
    fn = getattr(jobs, name, None)
    if fn is None or name.startswith("_") or getattr(fn, "__module__", None) != jobs.__name__:
        raise SystemExit(f"unknown job {name!r}")
    return fn


def _params(fn, args) -> dict:
    accepted = inspect.signature(fn).parameters
    params = {}
    if args.as_of and "as_of" in accepted:
        params["as_of"] = dt.date.fromisoformat(args.as_of)
    if args.run_ts and "run_ts" in accepted:
        params["run_ts"] = dt.datetime.fromisoformat(args.run_ts)
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="partner_ledger")
    parser.add_argument("action", choices=["show", "write", "commit"])
    parser.add_argument("name")
    parser.add_argument("snapshot")
    parser.add_argument("target", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--as-of", default=None)
    parser.add_argument("--run-ts", default=None)
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.action == "commit":
        fn = COMMITS.get(args.name)
        if fn is None or not args.target:
            raise SystemExit(f"commit needs one of {sorted(COMMITS)} and a target folder")
        params = _params(fn, args)
        if "secret" in inspect.signature(fn).parameters:
            params["secret"] = jobs.form_secret(spark)
        print(fn(spark, args.snapshot, args.target, **params))
        return
    fn = _job(args.name)
    df = fn(spark, args.snapshot, **_params(fn, args))
    if args.action == "show":
        df.show(args.rows, truncate=False)
    else:
        if not args.target:
            raise SystemExit("write needs a target folder")
        df.write.mode("errorifexists").parquet(args.target)


if __name__ == "__main__":
    main()
