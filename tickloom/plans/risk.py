"""Queries for risk metrics and correlations between symbols."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import backtest, correlations, risk
from tickloom.sources import datasets


def daily_volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by mean rolling volatility for each day."""
    return risk.rank_by_volatility(datasets.ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery timestamp."""
    return risk.compute_max_drawdowns(datasets.ticks(spark, data_dir))


def bitcoin_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against BITCOIN from one-minute returns."""
    return risk.compute_betas(datasets.ticks(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of one-minute returns for symbols that share a watchlist."""
    return correlations.compute_watchlist_correlations(
        datasets.ticks(spark, data_dir), datasets.watchlists(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of strongly correlated watchlist symbols."""
    return correlations.find_correlated_groups(watchlist_correlations(spark, data_dir))


def backtest_trend_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each symbol only while its price is above its moving average."""
    return backtest.compute_trend_rule_returns(datasets.ticks(spark, data_dir))
