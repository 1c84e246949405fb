"""Layer jobs: publish the cleaned tables and build the analytic layer.

Each job takes the folder of raw feeds and a lake root.  Tables are written
as Parquet folders under the lake and registered in a catalog database per
layer; the returned DataFrame summarises what was published and is computed
by Spark from the written tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, fresh_dir, written
from vitrine.operators.contracts import (
    ContractViolation,
    assert_contract,
    contract_report,
    silver_contract,
)
from vitrine.plans import gold as g
from vitrine.plans.silver import PublishedSilver, StoredSilver
from vitrine.schemas import CUSTOMERS, FEEDS
from vitrine.sources.lake import (
    ensure_database,
    materialize,
    read_if_stored,
    read_table,
    register_table,
    write_partitioned,
)


def silver_path(lake: str, resource: str) -> str:
    return f"{lake.rstrip('/')}/silver/{resource}"


def gold_path(lake: str, model: str) -> str:
    return f"{lake.rstrip('/')}/gold/{model}"


def publish_validated(df: DataFrame, contract, path: str, partition_cols: list[str],
                      database: str | None = None, table: str | None = None) -> DataFrame:
    """Validate, then write only if every check passed; return the stored table.

    The table is first written to the shared work folder, so the checks judge
    the very rows that are published.  On any failure the contract error is
    raised and nothing is published.
    """
    spark = df.sparkSession
    staged = written(df, "staged")
    assert_contract(staged, contract)
    write_partitioned(staged, path, partition_cols, replace="table")
    if database and table:
        register_table(spark, database, table, path, df.schema, partition_cols)
    return read_table(spark, path, df.schema)


def build_silver(spark: SparkSession, source: str, lake: str | None = None,
                 as_of: str = DEFAULT_AS_OF, database: str = "silver") -> DataFrame:
    """Clean, validate and publish the six tables in dependency order.

    All six tables are cleaned, staged in the shared work folder and validated
    there side by side (orders are repaired against the cleaned customers of
    this run).  Tables before the first one, in dependency order, that fails its
    contract or cannot be cleaned are then published from what was staged, again
    side by side, and the job raises for the failing table: the same end state
    as publishing one table after the other and stopping at the first failure.
    Returns rows read and rows written per table.
    """
    lake = lake or fresh_dir(spark, "lake")
    staged = StoredSilver(spark, source, as_of)
    contracts = {r: silver_contract(feed, as_of) for r, feed in FEEDS.items()}

    def report(resource: str):
        """Failed checks, or the error that kept the table from being cleaned."""
        try:
            return contract_report(staged.table(resource), contracts[resource])
        except PySparkException as err:
            return err

    # Customers come first, since orders read them.
    reports = {CUSTOMERS.resource: report(CUSTOMERS.resource)}
    others = [r for r in FEEDS if r not in reports]
    with ThreadPoolExecutor(max_workers=len(others)) as pool:
        reports |= dict(zip(others, pool.map(report, others)))
    order = list(FEEDS)
    failing = next((r for r in order if reports[r]), None)
    publish = order[:order.index(failing)] if failing else order

    def write(resource: str) -> None:
        path, table = silver_path(lake, resource), staged.table(resource)
        write_partitioned(table, path, ["data_extracao"], replace="table")
        register_table(spark, database, resource, path, table.schema, ["data_extracao"])

    ensure_database(spark, database, f"{lake.rstrip('/')}/silver")
    with ThreadPoolExecutor(max_workers=max(1, len(publish))) as pool:
        list(pool.map(write, publish))
    if failing and isinstance(reports[failing], PySparkException):
        raise reports[failing]
    if failing:
        raise ContractViolation(contracts[failing].table, reports[failing])
    published = {r: read_table(spark, silver_path(lake, r), FEEDS[r].silver_schema)
                 for r in FEEDS}
    rows_in = _union([staged.bronze(r).agg(F.count(F.lit(1)).alias("rows_in"))
                      .select(F.lit(r).alias("table_name"), "rows_in") for r in FEEDS])
    rows_out = _union([published[r].agg(F.count(F.lit(1)).alias("rows_out"))
                       .select(F.lit(r).alias("table_name"), "rows_out") for r in FEEDS])
    return rows_in.join(rows_out, "table_name").select("table_name", "rows_in", "rows_out")


def build_gold(spark: SparkSession, source: str, lake: str | None = None,
               as_of: str = DEFAULT_AS_OF, database: str = "gold",
               from_published: bool | None = None) -> DataFrame:
    """Build six staging views, three dimensions and three facts, each rebuilt whole.

    Models are built after the models they read: staging views first, then
    dimensions and facts, each stored table read back for its dependants.
    The cleaned tables are read from ``lake/silver`` if ``build_silver`` has
    published all of them there.  Otherwise, or with ``from_published=False``,
    each feed of ``source`` is cleaned once.
    """
    lake = lake or fresh_dir(spark, "lake")
    if from_published is None:
        from_published = all(read_if_stored(spark, silver_path(lake, r)) is not None for r in FEEDS)
    silver = (PublishedSilver(spark, lake, source, as_of) if from_published
              else StoredSilver(spark, source, as_of))
    models = g.Gold(spark, source, as_of, silver=silver)
    built: dict[str, tuple[str, DataFrame]] = {}
    for name in g.Gold.VIEWS:
        built[name] = ("view", materialize(models.model(name), name, "view"))
    stg = {name: df for name, (_, df) in built.items()}
    dims = {
        "dim_customers": g.build_dim_customers(stg["stg_customers"]),
        "dim_sellers": stg["stg_sellers"],
        "dim_products": stg["stg_products"],
        "fct_order_items": g.build_fct_order_items(stg["stg_order_items"], stg["stg_orders"]),
        "fct_orders": g.build_fct_orders(stg["stg_orders"], stg["stg_order_items"],
                                         stg["stg_payments"]),
    }
    ensure_database(spark, database, f"{lake.rstrip('/')}/gold")
    # These five tables read only the staging views, so they are written side by side.
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        stored = {name: pool.submit(materialize, df, name, "table", gold_path(lake, name), database)
                  for name, df in dims.items()}
        for name, future in stored.items():
            built[name] = ("table", future.result())
    daily = g.daily_revenue(built["fct_orders"][1])
    built["fct_receita_diaria"] = ("table", materialize(
        daily, "fct_receita_diaria", "table", gold_path(lake, "fct_receita_diaria"), database))
    return _union([
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("model"), F.lit(kind).alias("kind"), "rows")
        for name, (kind, df) in built.items()])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_silver(spark: SparkSession, source: str, resource: str, lake: str | None = None,
                   as_of: str = DEFAULT_AS_OF, database: str = "silver") -> DataFrame:
    """Clean one table, validate it, and write it only if nothing failed.

    Raises ``ContractViolation`` with every failure and writes nothing when a
    check fails; otherwise returns the table as stored.
    """
    from vitrine.plans.silver import Silver

    lake = lake or fresh_dir(spark, "lake")
    feed = FEEDS[resource]
    cleaned = Silver(spark, source, as_of).table(resource)
    return publish_validated(cleaned, silver_contract(feed, as_of), silver_path(lake, resource),
                             ["data_extracao"], database, resource)


def publish_silver_customers(spark: SparkSession, source: str, lake: str | None = None,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Validated, published cleaned customers."""
    return publish_silver(spark, source, "customers", lake, as_of)


def publish_silver_sellers(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Validated, published cleaned sellers."""
    return publish_silver(spark, source, "sellers", lake)


def publish_silver_products(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Validated, published cleaned products."""
    return publish_silver(spark, source, "products", lake)


def publish_silver_orders(spark: SparkSession, source: str, lake: str | None = None,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Validated, published cleaned orders (repaired against the cleaned customers)."""
    return publish_silver(spark, source, "orders", lake, as_of)


def publish_silver_order_items(spark: SparkSession, source: str,
                               lake: str | None = None) -> DataFrame:
    """Validated, published cleaned order lines."""
    return publish_silver(spark, source, "order_items", lake)


def publish_silver_payments(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Validated, published cleaned payments."""
    return publish_silver(spark, source, "payments", lake)
