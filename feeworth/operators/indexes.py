"""Daily closes and returns of market indexes, and their joins with scheme prices.

Each index is first deduplicated to one row per date. Its size is then bounded by the number of calendar
days (36,525 per century), so a single index is small enough to sort in one task and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feeworth.functions.numeric import simple_return, varies
from feeworth.functions.parsing import parse_decimal, strip_separators
from feeworth.functions.risk import DEFAULT_RISK
from feeworth.operators.balance import broadcast_or_salted_join


def trading_days(quotes: DataFrame) -> DataFrame:
    """Return the distinct dates that have a benchmark quote, regardless of its close value."""
    return quotes.select("trade_date").dropna().distinct()


def benchmark_series(quotes: DataFrame) -> DataFrame:
    """Return one close and return per date, keeping each date's last line and forward-filling blank closes.

    Any other non-numeric close fails the query, because every scheme's beta would depend on it.
    """
    latest = (
        quotes.filter("trade_date IS NOT NULL")
        .groupBy("trade_date")
        .agg(F.expr("max_by(close_text, line_no) text"))
    )
    cleaned_text = strip_separators("text")
    error_message = F.concat(
        F.lit("Benchmark close '"),
        "text",
        F.lit("' on "),
        "trade_date",
        F.lit(" is not a number."),
    )
    close = F.when(
        cleaned_text != "",
        F.coalesce(parse_decimal(cleaned_text), F.raise_error(error_message)),
    )
    closes = latest.select(
        "trade_date",
        close.alias("close_value"),
        (cleaned_text == "").alias("was_blank"),
    )
    return _with_returns(closes, Window.orderBy("trade_date"), "benchmark_return")


def index_series(quotes: DataFrame) -> DataFrame:
    """Return one close and return per index and date, keeping the last line from the newest file."""
    latest_quote = F.max(F.struct("file_id", "line_no", "close_text"))
    closes = quotes.groupBy("index_name", "trade_date").agg(
        latest_quote["file_id"].alias("file_id"),
        parse_decimal(latest_quote["close_text"]).alias("close_value"),
    )
    return _with_returns(
        closes, Window.partitionBy("index_name").orderBy("trade_date"), "index_return"
    )


def _with_returns(
    closes: DataFrame, window: WindowSpec, return_column: str
) -> DataFrame:
    forward_filled = closes.withColumn(
        "close_value", F.last("close_value", ignorenulls=True).over(window)
    )
    return forward_filled.withColumn(
        return_column, simple_return("close_value", F.lag("close_value").over(window))
    )


def join_by_date(
    prices: DataFrame, date_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a table with one row per `trade_date` to the prices, without shuffling or reordering them."""
    return prices.join(
        F.broadcast(date_lookup.withColumnRenamed("trade_date", "nav_date")),
        "nav_date",
        how,
    )


def index_levels_as_of(
    df: DataFrame, date_column: str, benchmark: DataFrame
) -> DataFrame:
    """Build a broadcast lookup of `level`, the last positive close as of each distinct date in `date_column`."""
    closes = benchmark.filter("close_value > 0").select(
        F.col("trade_date").alias(date_column), "close_value"
    )
    dates = (
        df.select(date_column)
        .unionByName(closes, allowMissingColumns=True)
        .groupBy(date_column)
        .agg(F.max("close_value"))
    )
    level = F.last("close", ignorenulls=True).over(Window.orderBy(date_column))
    return F.broadcast(
        dates.toDF(date_column, "close").select(date_column, level.alias("level"))
    )


def find_best_fit_index(
    returns: DataFrame, indexes: DataFrame, min_days: int = DEFAULT_RISK.window
) -> DataFrame:
    """Find the index most correlated with each scheme's daily returns, with the scheme's beta and alpha against it."""
    fund_col = "daily_return"
    index_col = "index_return"
    index_returns = indexes.select(
        "index_name", F.col("trade_date").alias("nav_date"), index_col
    ).dropna()
    fund_returns = returns.select("schemecode", "nav_date", fund_col).dropna(
        subset=fund_col
    )
    covariance = F.covar_pop(fund_col, index_col)
    beta = F.try_divide(covariance, F.var_pop(index_col))
    regressions = (
        broadcast_or_salted_join(
            fund_returns, index_returns, "nav_date", spread_by="schemecode"
        )
        .groupBy("schemecode", "index_name")
        .agg(
            F.count("*").alias("shared_days"),
            F.try_divide(
                covariance, F.sqrt(F.var_pop(fund_col) * F.var_pop(index_col))
            ).alias("correlation"),
            beta.alias("beta"),
            (F.avg(fund_col) - beta * F.avg(index_col)).alias("mean_alpha"),
            (varies(fund_col) & varies(index_col)).alias("both_move"),
        )
        .filter(F.col("both_move") & (F.col("shared_days") >= min_days))
    )
    rank = F.row_number().over(
        Window.partitionBy("schemecode").orderBy(F.desc("correlation"), "index_name")
    )
    return (
        regressions.withColumn("place", rank)
        .filter(F.col("place") == 1)
        .drop("place", "both_move")
    )
