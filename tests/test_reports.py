"""Whole-pipeline jobs: every result written, counts agree, reruns are stable."""

from __future__ import annotations

from orderlens.operators import loyalty as loyalty_operators
from orderlens.plans import delivery, loyalty, reference_sql
from orderlens.sources.tables import read_table


def test_loyalty_report(spark, small, scratch):
    first = {r.result: r.n_rows for r in loyalty.run_loyalty_report(spark, small, scratch).collect()}
    assert list(first) == reference_sql.REPORTS["loyalty_report"]
    for name, n in first.items():
        assert n == getattr(loyalty, name)(spark, small).count(), name
        assert read_table(spark, f"{scratch}/{name}").count() == n
    again = {r.result: r.n_rows for r in loyalty.run_loyalty_report(spark, small, scratch).collect()}
    assert again == first


def test_delivery_report(spark, small, scratch):
    first = {r.result: r.n_rows for r in delivery.run_delivery_report(spark, small, scratch).collect()}
    assert list(first) == reference_sql.REPORTS["delivery_report"]
    for name, n in first.items():
        assert n == getattr(delivery, name)(spark, small).count(), name


def test_prepare_is_repeatable_and_keeps_checks(spark, small, scratch):
    first = sorted(delivery.prepare(spark, small, scratch).collect())
    lines = sorted(map(tuple, read_table(spark, f"{scratch}/lines").collect()))
    again = sorted(delivery.prepare(spark, small, scratch).collect())
    assert first == again
    assert sorted(map(tuple, read_table(spark, f"{scratch}/lines").collect())) == lines
    assert {r.table_name for r in first} == {"lines", "deliveries", "recipes", "products", "toppings", "couriers"}
    orphans = read_table(spark, f"{scratch}/checks/recipe_topping_orphans")
    assert orphans.count() == delivery.recipe_topping_orphans(spark, small).count()


def test_writes_never_replace_foreign_folders(spark, small, scratch):
    import os

    import pytest

    from orderlens.sources.tables import write_table
    keep = os.path.join(scratch, "notes")
    os.makedirs(keep)
    with open(os.path.join(keep, "keep.txt"), "w") as f:
        f.write("made up for the test")
    df = spark.range(3)
    with pytest.raises(FileExistsError):
        write_table(df, keep)
    assert os.path.exists(os.path.join(keep, "keep.txt"))
    table = os.path.join(scratch, "table")
    write_table(df, table)
    write_table(spark.range(5), table)
    assert spark.read.parquet(table).count() == 5


def test_loyalty_tables_round_trip(spark, odd, scratch):
    import pyarrow.parquet as pq

    written = loyalty.write_loyalty_tables(spark, odd, scratch)
    raw = pq.read_table(f"{odd}/members.parquet").to_pylist()
    earliest = {}
    for r in raw:
        if r["join_date"] is not None:
            code = r["customer_id"].strip(" \t\n\r\f\v")
            earliest[code] = min(earliest.get(code, r["join_date"]), r["join_date"])
    assert {r.customer_id: r.join_date for r in written.members.collect()} == earliest
    assert written.members.count() == len(earliest)
    assert written.purchases.count() == pq.read_metadata(f"{odd}/purchases.parquet").num_rows
    assert written.purchases.where("customer_id != trim(customer_id)").count() == 0
    assert sorted(map(tuple, written.menu.collect())) == sorted(
        tuple(r.values()) for r in pq.read_table(f"{odd}/menu.parquet").to_pylist())


def test_results_from_shared_counts_equal_those_from_purchases(spark):
    purchases = spark.range(400).selectExpr(
        "concat('C', id % 5) customer_id", "date_add(date'2021-01-01', cast(id % 40 as int)) order_date", "id % 4 product_id")
    menu = spark.createDataFrame([(0, "sushi", 10), (1, "ramen", 12), (2, "curry", None)], "product_id long, product_name string, price int")
    members = spark.sql("select 'C1' customer_id, date'2021-01-20' join_date union all select 'C2', date'2021-01-07'")
    counts = loyalty_operators.member_purchase_counts(purchases, menu, members)
    rows = lambda df: sorted(map(str, df.collect()))
    for name in ("customer_spend", "first_purchases", "top_products", "top_customer_products", "favourite_products", "loyalty_points"):
        result = getattr(loyalty_operators, name)
        assert rows(result(counts, None)) == rows(result(purchases, menu)), name
    for name in ("first_after_join", "purchases_before_join", "last_before_join", "spend_before_join", "member_points",
                 "promo_points", "membership_ledger", "ranked_ledger"):
        result = getattr(loyalty_operators, name)
        assert rows(result(counts, None, None)) == rows(result(purchases, menu, members)), name
