"""The tables that jobs share, derived lazily from one source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfline.feeds import DELIVERIES, FEEDS, INVENTORY, ORDERS, PRODUCTS, STORES, Feed
from shelfline.operators import dimensions, facts, stock
from shelfline.operators.csv_load import parse_feed, exclude_loaded_files
from shelfline.operators.refine import refine_feed
from shelfline.sources.inputs import Source, read_landing_lines, read_raw, read_receipts
from shelfline.sources.intake import is_up_to_date
from shelfline.sources.sheets import resolve_sheet
from shelfline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Datasets:
    """Lazy, unpersisted datasets, so each job reads only the columns and rows that it needs.

    If the source is a warehouse, its refined and fact tables are read instead of recomputed,
    provided they are up to date with the raw tables. Reports then also include any late-arriving
    files merged into them.
    """

    spark: SparkSession
    source: Source

    def raw(self, feed: Feed) -> DataFrame:
        return read_raw(self.spark, self.source, feed)

    def raw_feeds(self, feeds: Sequence[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in feeds}

    def landed(self, feed: Feed) -> DataFrame:
        """Return a feed's rows from landed files that have not been loaded yet."""
        df = parse_feed(read_landing_lines(self.spark, self.source), feed)
        if isinstance(self.source, Warehouse):
            return exclude_loaded_files(df, self.source.table("raw", feed.name).read())
        return df

    def refined(self, feed: Feed, *extra_cols: str) -> DataFrame:
        """Return a feed's refined table, with any ``extra_cols`` from its raw rows appended."""
        df = refine_feed(
            self.raw(feed), feed, *extra_cols, sheet=resolve_sheet(self.source)
        )
        if extra_cols:
            return df
        df = self._stored_or(df, feed, "refined", feed.name)
        return (
            self._stored_or(df, feed, "marts", "store_dimension")
            if feed is STORES
            else df
        )

    def refined_feeds(self, feeds: Sequence[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        return {feed: self.refined(feed) for feed in feeds}

    def order_fact(self, up_to: str | None = None) -> DataFrame:
        """Return the current orders, with all columns or only those through the ``up_to`` column."""
        df = facts.order_fact(self.raw(ORDERS), up_to)
        return self._stored_or(df, ORDERS, "marts", "order_fact")

    def delivery_fact(self) -> DataFrame:
        df = facts.delivery_fact(self.raw(DELIVERIES), resolve_sheet(self.source))
        return self._stored_or(df, DELIVERIES, "marts", "delivery_fact")

    def inventory_fact(self) -> DataFrame:
        df = facts.inventory_fact(self.raw(INVENTORY))
        return self._stored_or(df, INVENTORY, "marts", "inventory_fact")

    def receipts(self) -> DataFrame:
        return read_receipts(self.spark, self.source)

    def latest_counts(self) -> DataFrame:
        return facts.latest_counts(self.raw(INVENTORY))

    def product_dimension(self) -> DataFrame:
        return dimensions.product_dimension(self.raw(PRODUCTS))

    def current_metrics(self) -> DataFrame:
        orders = self.order_fact(up_to="quantity_ordered")
        return stock.current_metrics(
            orders, self.latest_counts(), self.product_dimension()
        )

    def _stored_or(
        self, derived: DataFrame, feed: Feed, layer: str, table_name: str
    ) -> DataFrame:
        if isinstance(self.source, Warehouse):
            table = self.source.table(layer, table_name)
            if is_up_to_date(table, self.source, feed):
                return table.read().select(*derived.columns)
        return derived
