"""Command line: run a layer job or print a report.

    python -m vitrine daily-batch --api-log DIR --lake DIR [--run-date D] [--as-of TS]
    python -m vitrine build-silver --source DIR --lake DIR [--as-of TS]
    python -m vitrine build-gold --source DIR --lake DIR [--as-of TS] [--from-published]
    python -m vitrine report NAME --source DIR [--limit N]

``--source`` is a folder with one ``bronze_<resource>.parquet`` dataset per
feed (the lake's ``bronze`` folder works too).  Without ``--master`` the
session uses the cluster the job was submitted to.
"""

from __future__ import annotations

import argparse

from vitrine.config import DEFAULT_AS_OF, DEFAULT_RUN_DATE, build_session
from vitrine.plans import bronze, contracts, gold, history, layers, marts, profiling, silver

REPORTS = {
    name: getattr(module, name)
    for module, names in [
        (silver, ["silver_customers", "silver_sellers", "silver_products", "silver_orders",
                  "silver_order_items", "silver_payments", "silver_orders_keep_last"]),
        (gold, ["stg_orders", "dim_customers", "dim_sellers", "dim_products", "fct_order_items",
                "fct_orders", "fct_orders_per_order_payments", "fct_receita_diaria",
                "fct_receita_diaria_per_order"]),
        (contracts, ["contract_failure_report", "silver_contract_check", "bronze_schema_check"]),
        (profiling, ["profile_columns", "profile_describe", "profile_nulls", "profile_duplicates",
                     "profile_value_counts", "approx_profile_quantiles"]),
        (marts, ["seller_daily_sales", "category_daily_sales", "top_products_by_category",
                 "top_sellers", "customer_lifetime_summary", "state_daily_revenue",
                 "payment_type_daily_mix", "order_payment_reconciliation",
                 "orphan_reference_report", "monthly_revenue", "cohort_retention",
                 "revenue_rolling_7d", "seller_customer_state_flows", "installment_profile",
                 "approx_daily_distinct_customers", "approx_top_sellers",
                 "freight_share_by_route", "order_status_funnel",
                 "price_realization_by_category", "repeat_purchase_lag"]),
        (history, ["order_status_history", "snapshot_change_log", "customer_history_scd2",
                   "lost_update_report", "late_arrival_report", "duplicate_conflict_report",
                   "cleaning_audit"]),
        (bronze, ["parse_api_pages", "failed_page_report", "snapshot_range_scan",
                  "snapshot_volume_report"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitrine")
    parser.add_argument("command", choices=["daily-batch", "build-silver", "build-gold", "report"])
    parser.add_argument("name", nargs="?")
    parser.add_argument("--source")
    parser.add_argument("--api-log")
    parser.add_argument("--lake")
    parser.add_argument("--run-date", default=DEFAULT_RUN_DATE)
    parser.add_argument("--as-of", default=DEFAULT_AS_OF)
    parser.add_argument("--master")
    parser.add_argument("--limit", type=int, default=50)
    parser.add_argument("--from-published", action="store_true",
                        help="build gold from the silver tables published under --lake")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "daily-batch":
        bronze.daily_batch(spark, args.api_log, args.lake, args.run_date, args.as_of).show()
    elif args.command == "build-silver":
        layers.build_silver(spark, args.source, args.lake, args.as_of).show()
    elif args.command == "build-gold":
        layers.build_gold(spark, args.source, args.lake, args.as_of,
                          from_published=args.from_published or None).show(50, False)
    else:
        if args.name not in REPORTS:
            parser.error(f"unknown report; choose from {', '.join(sorted(REPORTS))}")
        REPORTS[args.name](spark, args.source).show(args.limit, False)


if __name__ == "__main__":
    main()
