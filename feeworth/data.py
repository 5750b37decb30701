"""Access to the tables in an input directory and the standard views derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeworth.assumptions import Assumptions, AssumptionOverrides
from feeworth.functions.dates import DateLayouts, DateLayoutSpec
from feeworth.ml.trees import Tree, load_trees
from feeworth.operators import features, indexes, prices, twins
from feeworth.operators.metrics import has_outcome, has_valid_score
from feeworth.operators.prices import DATE_ORDER
from feeworth.operators.selection import latest_scores
from feeworth.operators.snapshots import model_dataset
from feeworth.operators.universe import select_universe
from feeworth.session import materialize
from feeworth.sources.index_csv import explode_valid_quotes, inspect_files
from feeworth.sources.inputs import (
    has_input,
    resolve_input_path,
    read_input_from_path,
    load_date_layouts,
)
from feeworth.sources.versions import resolve_versioned_path


class FundData:
    """Entry point for analyses: `FundData(spark, input_dir).dataset()` returns the labelled quarterly table.

    `prices_dir` overrides the `nav_feed` input, and `date_layouts` overrides `date_layouts.json`.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        assumptions: AssumptionOverrides | None = None,
        prices_dir: str | None = None,
        date_layouts: DateLayoutSpec | None = None,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.assumptions = Assumptions.of(assumptions)
        self._elsewhere = (
            {"nav_feed": resolve_versioned_path(spark, prices_dir)}
            if prices_dir
            else {}
        )
        self._stated = date_layouts

    @cached_property
    def date_layouts(self) -> DateLayouts:
        """Date layouts accepted in the CSV inputs."""
        return (
            load_date_layouts(self.spark, self.input_dir)
            if self._stated is None
            else DateLayouts.of(self._stated)
        )

    def has(self, name: str) -> bool:
        """Return whether the named input exists."""
        return name in self._elsewhere or has_input(self.spark, self.input_dir, name)

    def location(self, name: str) -> str:
        """Return the path of the named input."""
        return self._elsewhere.get(name) or resolve_input_path(
            self.spark, self.input_dir, name
        )

    def read(self, name: str) -> DataFrame:
        """Read a raw input; see `schemas.INPUT_SCHEMAS` for valid names."""
        return read_input_from_path(
            self.spark, self.location(name), name, self.date_layouts
        )

    def universe(self) -> DataFrame:
        """Return the equity growth schemes whose fund has at least two plans."""
        return select_universe(self.read("scheme_catalog"))

    def pairs(self) -> DataFrame:
        """Pair each regular plan in the universe with its matching direct plan."""
        return twins.pair_plans(
            materialize(
                self.universe().select("schemecode", "schemename", "base_fund_name")
            )
        )

    def prices(self) -> DataFrame:
        """Return the latest price for each scheme and date."""
        return prices.latest_prices(self.read("nav_feed"))

    def returns(self) -> DataFrame:
        """Return the prices with a daily return column."""
        return prices.with_daily_return(self.prices())

    def quarter_ends(self) -> DataFrame:
        """Return each scheme's last price and return per quarter."""
        return prices.quarter_ends(self.prices())

    def twin_prices(self, pairs: DataFrame | None = None) -> DataFrame:
        """Return regular and direct plan prices on dates where both are positive. Defaults to all pairs."""
        members = twins.fund_members(self.pairs() if pairs is None else pairs)
        feed = self.read("nav_feed")
        weekly_prices = prices.pack_prices_by_week(feed, row_count=feed.count()).join(
            members, "schemecode"
        )
        pair_prices = (
            twins.join_pair_prices_by_week(weekly_prices)
            .repartition("regular_code")
            .sortWithinPartitions("regular_code", "week")
        )
        return twins.shared_days(pair_prices).filter(
            F.least("regular_nav", "direct_nav") > 0
        )

    def trading_days(self) -> DataFrame:
        """Return the dates on which the benchmark traded."""
        return indexes.trading_days(self.read("index_quotes"))

    def benchmark(self) -> DataFrame:
        """Return the benchmark's daily close and return."""
        return indexes.benchmark_series(self.read("index_quotes"))

    def other_indexes(self) -> DataFrame:
        """Return closes and returns from the valid index files."""
        return indexes.index_series(
            explode_valid_quotes(inspect_files(self.read("index_files")))
        )

    def panel(self) -> DataFrame:
        """Return the panel of scheme and benchmark returns on trading days."""
        return features.build_panel(self.returns(), self.benchmark())

    def dataset(
        self, panel: DataFrame | None = None, order: Sequence[str] = DATE_ORDER
    ) -> DataFrame:
        """Build labelled quarterly rolling features under the configured assumptions. Defaults to the feed's panel."""
        assumptions = self.assumptions
        return model_dataset(
            self.panel() if panel is None else panel,
            order,
            assumptions.risk,
            assumptions.require_future,
        )

    def trees(self) -> list[Tree]:
        """Load the trees of the saved boosted model."""
        return load_trees(self.read("saved_trees"))

    def judged_predictions(self) -> DataFrame:
        """Return logged predictions with a valid score and known outcome. Rescored snapshots are not deduplicated."""
        return self.read("prediction_log").filter(has_valid_score() & has_outcome())

    def quarter_scores(self) -> DataFrame:
        """Return the latest logged score per model, scheme and quarter."""
        return latest_scores(self.read("prediction_log"))
