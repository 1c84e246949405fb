"""Properties that hold for any input: key repair, revenue identities, partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import rows_of_spark
from vitrine.operators.cleaning import keep_one_copy, repair_orphan_keys
from vitrine.plans import gold

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "", "A", "Desconhecido"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(children=st.lists(keys, max_size=12), parents=st.lists(st.sampled_from(["a", "b", "c", ""]),
                                                              max_size=5))
def test_repair_keeps_rows_and_only_known_keys(spark, children, parents):
    child = spark.createDataFrame([(i, k) for i, k in enumerate(children)], "id int, k string")
    parent = spark.createDataFrame([(k,) for k in parents], "k string")
    out = {r.id: r.k for r in repair_orphan_keys(child, "k", parent).collect()}
    assert len(out) == len(children)
    for i, k in enumerate(children):
        assert out[i] == (k if k in parents else "Desconhecido")


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]),
                               st.sampled_from(["2026-01-01", "2026-01-02"]),
                               st.integers(0, 5), st.integers(0, 9)), min_size=1, max_size=15))
def test_first_copy_is_the_smallest_date_and_position(spark, rows):
    df = spark.createDataFrame(rows, "k string, data_extracao string, _seq int, v int")
    got = {r.k: (r.data_extracao, r._seq) for r in keep_one_copy(df, "k").collect()}
    want = {}
    for k, d, s, _ in rows:
        want[k] = min(want.get(k, (d, s)), (d, s))
    assert got == want


def test_valid_plus_cancelled_is_total(spark, sf001):
    for r in gold.fct_receita_diaria(spark, sf001).collect():
        assert r.pedidos_validos + r.pedidos_cancelados == r.pedidos_total
        assert 0.0 <= r.taxa_cancelamento <= 1.0


def test_shuffle_partitions_change_no_result(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of_spark(gold.fct_receita_diaria_per_order(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of_spark(gold.fct_receita_diaria_per_order(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
