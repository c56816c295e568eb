"""The analysis job: a text report and the data for five charts, published together."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tickerloom.analytics import summaries
from tickerloom.functions.text import plain_decimal
from tickerloom.operators.numbering import ROW_NO, number_rows
from tickerloom.session import checkpoint, run_concurrently
from tickerloom.sources import Store
from tickerloom.sources.files import Files
from tickerloom.sources.table import new_batch_name

# Report templates. Each section has its heading lines and a format string for the text after each ticker.
SEPARATOR = "=" * 50
HEADER = [
    SEPARATOR,
    "STOCK DATA ANALYSIS REPORT",
    SEPARATOR,
    "Generated on: {:%Y-%m-%d %H:%M:%S}",
]
SECTIONS = [
    (["### Average Closing Prices ###"], "Avg=$%s, Min=$%s, Max=$%s"),
    (["### Total Dividends per Stock ###"], "$%s"),
    (["### Total Insider Transactions per Stock ###"], "%s transactions"),
    (["### Average Sentiment per Stock ###"], "Sentiment Score = %s"),
    (
        [
            "### Closing Price Trends Over Time ###",
            "This section shows the minimum and maximum prices, and trends for each stock.",
            "",
        ],
        "Min=$%s on %s, Max=$%s on %s",
    ),
]
FOOTER = [SEPARATOR, "End of Report", SEPARATOR]

BAR_CHARTS = [
    "avg_closing_price",
    "total_dividends",
    "total_transactions",
    "avg_sentiment",
]
CHART_SCHEMAS = {
    **dict.fromkeys(BAR_CHARTS, "metric STRING, ticker STRING, value DOUBLE"),
    "trend": "price_id BIGINT, ticker STRING, date DATE, close DOUBLE, moving_avg DOUBLE",
}


class Summaries(NamedTuple):
    """One summary table per report section, in section order. The first four also feed the bar charts."""

    closing_prices: DataFrame
    dividends: DataFrame
    insider_transactions: DataFrame
    sentiment: DataFrame
    extremes: DataFrame


def summarise(store: Store) -> Summaries:
    """Compute and checkpoint each summary once, so that all downstream outputs are consistent."""
    stocks = store.read("stocks")
    tables = [
        summaries.aggregate_close_metrics(store.read("stock_prices"), stocks),
        summaries.total_dividends(store.read("dividends"), stocks),
        summaries.insider_transaction_counts(
            store.read("insider_transactions"), stocks
        ),
        summaries.average_sentiment(store.read("sentiments"), stocks),
    ]
    close_metrics, *others = run_concurrently(
        store.spark, *(partial(checkpoint, table) for table in tables)
    )
    averages = close_metrics.select(
        "ticker", "avg_closing_price", "min_price", "max_price"
    )
    return Summaries(averages, *others, summaries.select_price_extremes(close_metrics))


def _format_value(name: str, data_type: str) -> Column:
    value = col(name)
    return coalesce(
        plain_decimal(value) if data_type == "double" else value.cast("string"),
        lit("nan"),
    )


def report_lines(metrics: Summaries, generated_at: dt.datetime) -> DataFrame:
    """Build the report lines. Sort by `block`, `part` and `ticker` to get them in report order."""
    blocks = [
        [line.format(generated_at) for line in HEADER],
        *(["", *heading] for heading, _ in SECTIONS),
        ["", *FOOTER],
    ]
    static_lines = (
        metrics.extremes.sparkSession.range(1, numPartitions=1)
        .select(posexplode(lit(blocks)).alias("block", "lines"))
        .select(
            "block", posexplode("lines").alias("part", "line"), lit("").alias("ticker")
        )
    )
    sections = [
        summary.select(
            lit(block).alias("block"),
            lit(len(blocks[block])).alias("part"),
            format_string(
                f" - %s: {template}",
                *(_format_value(*column) for column in summary.dtypes),
            ).alias("line"),
            "ticker",
        )
        for block, (summary, (_, template)) in enumerate(
            zip(metrics, SECTIONS, strict=True), start=1
        )
    ]
    return reduce(DataFrame.unionByName, sections, static_lines)


def write_report(lines: DataFrame, path: str) -> None:
    """Write report lines to a new folder of text files, which form the report when concatenated in name order."""
    lines.orderBy("block", "part", "ticker").select("line").write.text(path)


class AnalysisFolder:
    """Output folder for published analyses. Each output has a fixed path, `<root>/<name>`, that any tool can read.

    Outputs replaced by a run are retained in the sibling folder `<root>.history`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.removesuffix("/")

    def publish(self, writers: Mapping[str, Callable[[str], None]]) -> None:
        """Write each output to a staging path, then move the outputs into place once all writes have succeeded."""
        files = Files(self.spark, self.root)
        run_dir = f"{files.absolute(self.root)}.history/{new_batch_name('run')}"
        run_concurrently(
            self.spark,
            *(
                partial(write, f"{run_dir}/draft/{name}")
                for name, write in writers.items()
            ),
        )
        for name in writers:
            if files.exists(self.path(name)):
                files.move(self.path(name), f"{run_dir}/replaced/{name}")
            files.move(f"{run_dir}/draft/{name}", self.path(name))

    def path(self, output: str) -> str:
        """Return the path of an output, given 'report' or a chart name."""
        return f"{self.root}/{output}"

    def read_chart(self, name: str) -> DataFrame:
        return self.spark.read.schema(CHART_SCHEMAS[name]).parquet(self.path(name))

    def read_report(self) -> DataFrame:
        """Read the published report as `line_no` and `line` columns."""
        lines = self._report_text().select(
            "value",
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("seen"),
        )
        numbered = number_rows(lines, ["file_name", "file_block_start", "seen"]).rows
        return numbered.select(col(ROW_NO).alias("line_no"), col("value").alias("line"))

    def describe(self) -> DataFrame:
        """Return each output's row count and, for charts, the ticker count, value count and value range."""

        def aggregate_chart(name: str) -> DataFrame:
            value_col = "moving_avg" if name == "trend" else "value"
            return self.read_chart(name).agg(
                lit(name).alias("output_name"),
                count("*").alias("row_count"),
                count_distinct("ticker").alias("ticker_count"),
                count(value_col).alias("value_count"),
                F.min(value_col).alias("min_value"),
                F.max(value_col).alias("max_value"),
            )

        line_count = self._report_text().agg(
            lit("report").alias("output_name"), count("*").alias("row_count")
        )
        return reduce(DataFrame.union, map(aggregate_chart, CHART_SCHEMAS)).unionByName(
            line_count, allowMissingColumns=True
        )

    def ticker_figures(self) -> DataFrame:
        """Snapshot the row count (`rows`) and latest `value` per chart and ticker, plus the report's line count."""

        def aggregate_chart(name: str) -> DataFrame:
            value = (
                max_by("moving_avg", struct("date", "price_id"))
                if name == "trend"
                else F.max("value")
            )
            metrics = (
                self.read_chart(name)
                .groupBy("ticker")
                .agg(count("*").alias("rows"), value.alias("value"))
            )
            return metrics.withColumn("output_name", lit(name))

        line_count = self._report_text().agg(
            lit("report").alias("output_name"), count("*").alias("rows")
        )
        charts = reduce(DataFrame.union, map(aggregate_chart, CHART_SCHEMAS))
        return checkpoint(charts.unionByName(line_count, allowMissingColumns=True))

    def restatements(self, previous: DataFrame) -> DataFrame:
        """Return a `previous` snapshot of `ticker_figures` side by side with the current one."""
        versions = {"before": previous, "after": self.ticker_figures()}
        combined = reduce(
            DataFrame.union,
            (rows.withColumn("version", lit(name)) for name, rows in versions.items()),
        )

        def pivot_metric(column: str, version: str) -> Column:
            return F.max(when(col("version") == version, col(column)))

        return combined.groupBy("output_name", "ticker").agg(
            *(
                zeroifnull(pivot_metric("rows", version)).alias(f"rows_{version}")
                for version in versions
            ),
            *(
                pivot_metric("value", version).alias(f"value_{version}")
                for version in versions
            ),
        )

    def _report_text(self) -> DataFrame:
        return self.spark.read.text(self.path("report"), lineSep="\n")


def summary_report(
    store: Store, output_dir: str, generated_at: dt.datetime
) -> AnalysisFolder:
    """Publish the text report, replacing any previous one. Chart data in `output_dir` is left unchanged."""
    folder = AnalysisFolder(store.spark, output_dir)
    folder.publish(
        {"report": partial(write_report, report_lines(summarise(store), generated_at))}
    )
    return folder


def run_analysis(
    store: Store, output_dir: str, generated_at: dt.datetime
) -> AnalysisFolder:
    """Publish the report, four bar-chart datasets and the trend dataset. The store is not modified."""
    stocks = store.read("stocks")
    prices = store.read("stock_prices")
    metrics = summarise(store)

    def write_trend(path: str) -> None:
        checkpoint(summaries.trend_series(prices, stocks)).orderBy(
            "ticker", "date", "price_id"
        ).write.parquet(path)

    folder = AnalysisFolder(store.spark, output_dir)
    folder.publish(
        {
            "trend": write_trend,
            "report": partial(write_report, report_lines(metrics, generated_at)),
            **{
                name: summaries.bar_series(summary).write.parquet
                for name, summary in zip(BAR_CHARTS, metrics)
            },
        }
    )
    return folder
