"""Test warehouse promotion and repair on synthetic shipments."""

import pytest

from parcelmill import schemas
from parcelmill.operators.checks import has_errors
from parcelmill.plans.warehouse import gold, star
from parcelmill.plans.warehouse.refresh import VERDICTS_TABLE
from parcelmill.plans.warehouse.releases import compare_rows, promote
from parcelmill.plans.warehouse.repair import repair
from parcelmill.sources import tables
from parcelmill.sources.catalog import Namespace, Target
from tests.rows import make_df, silver_row


def build_gold_from_rows(target: Target, *rows: dict) -> None:
    gold.build_gold(make_df(target.spark, list(rows), schemas.SILVER), target)


def get_row_counts(target: Target) -> list[int]:
    target.gold.attach(gold.TABLES)
    models = ("dim_carrier", star.FACT, "carrier_failure_summary")
    return [target.gold.table(model).count() for model in models]


def test_rows_are_compared_as_multisets(spark):
    old_df, new_df = (
        spark.createDataFrame(rows, "int") for rows in ([1, 1, 1, None], [1, None, 2])
    )
    assert tuple(compare_rows(old_df, new_df).first()) == (4, 3, 1, 2)


def test_promotion_is_atomic(spark, monkeypatch):
    dev = Target.scratch(spark)
    prod = dev.sibling("prod")
    original_write = Namespace._write_idle
    build_gold_from_rows(prod, silver_row(shipping_cost=None))
    build_gold_from_rows(
        dev, silver_row(shipping_cost=None), silver_row("S0000002", carrier="Birch")
    )

    def fail_on_fact_write(namespace, table, *args):
        if table == star.FACT:
            raise InterruptedError
        return original_write(namespace, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Namespace, "_write_idle", fail_on_fact_write)
        promote(dev, prod)
    assert get_row_counts(prod) == [1, 1, 1]

    report = {row.model: row[1:] for row in promote(dev, prod).collect()}
    assert report[star.FACT] == (1, 2, 1, 0, 0, True, 2)
    assert get_row_counts(prod) == [2, 2, 2]

    build_gold_from_rows(dev, *[silver_row()] * 3)
    report = {row.model: row[1:] for row in promote(dev, prod).collect()}
    assert report[star.FACT] == (2, 3, 3, 2, 1, False, 2)
    assert get_row_counts(prod) == [2, 2, 2]
    build_gold_from_rows(prod, silver_row())
    assert get_row_counts(prod) == [1, 1, 1]


def test_warehouse_passes_checks_after_retrying_interrupted_repair(
    spark, odd_dir, monkeypatch
):
    silver = tables.warehouse_shipments(spark, odd_dir)
    target = Target.scratch(spark)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(gold, "build_gold")
        repair(silver, target)
    retained_count = repair(silver, target).filter("disposition = 'kept'").count()

    assert target.gold.table(star.FACT).count() == retained_count > 0
    assert not has_errors(target.audit.table(VERDICTS_TABLE))
