"""Profiles and contract reports agree with SQL; approximate quartiles stay within bounds."""

import pytest

from tests.compare import assert_same, duck
from vitrine.plans import contracts, profiling
from vitrine.plans import profiling_sql as ref

CASES = [
    ("profile_columns", profiling.profile_columns, ref.PROFILE_COLUMNS_SQL),
    ("profile_nulls", profiling.profile_nulls, ref.PROFILE_NULLS_SQL),
    ("profile_duplicates", profiling.profile_duplicates, ref.PROFILE_DUPLICATES_SQL),
    ("profile_value_counts", profiling.profile_value_counts, ref.PROFILE_VALUE_COUNTS_SQL),
    ("profile_describe", profiling.profile_describe, ref.PROFILE_DESCRIBE_SQL),
    ("contract_failure_report", contracts.contract_failure_report, ref.CONTRACT_FAILURE_REPORT_SQL),
    ("quarantine_bad_rows", contracts.quarantine_bad_rows, ref.QUARANTINE_BAD_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_cleaned_tables_pass_their_contracts(spark, sf001):
    assert contracts.silver_contract_check(spark, sf001).count() == 0


def test_feeds_match_declared_schemas(spark, sf001):
    assert contracts.bronze_schema_check(spark, sf001).count() == 0


def test_approx_quartiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    got = {(r.table_name, r.column_name): r for r in profiling.approx_profile_quantiles(spark, sf001).collect()}
    assert got
    for (table, column), r in got.items():
        present = f"{column} is not null" + (" and not isnan({0})".format(column)
                                             if column in ("price", "freight_value", "base_price",
                                                           "payment_value") else "")
        values = sorted(v for (v,) in con.execute(
            f"select cast({column} as double) from {table} where {present}").fetchall())
        n = len(values)
        assert r["count"] == n and r["min"] == values[0] and r["max"] == values[-1]
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            target = p * n
            assert q in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (table, column, p)
