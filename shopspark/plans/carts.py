"""Cart read jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.operators import carts as ops
from shopspark.sources.tables import Tables


def cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.cart_lines(t.carts, t.cart_items)


def cart_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.cart_detail(t.carts, t.cart_items, t.products, t.combinations)


def cart_detail_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.cart_detail_ranked(t.carts, t.cart_items, t.products, t.combinations)


def cart_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.cart_count(t.users, t.carts, t.cart_items)


def cart_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.cart_summary(t.users, t.carts, t.cart_items, t.combinations)


def cart_line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.cart_line_totals(t.cart_items, t.combinations)


def stock_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.stock_check(t.cart_items, t.combinations)


def stock_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.stock_exposure(t.combinations, t.cart_items)
