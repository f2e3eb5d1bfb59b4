"""Panel rows produced as case rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.plans.config import DEFAULT, PanelConfig
from tessera.plans.staged import panel_from_stages


def cases_stream_panel(cases: DataFrame, covid19_tests: DataFrame,
                       stages: dict[str, DataFrame], out_dir: str, checkpoint_dir: str,
                       cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Append the panel rows of each arriving case row to a Parquet table.

    The joins are stream-static left joins against the stored feature tables
    and the static tests, so each case row yields its panel rows at once and
    no state is kept. The file sink records committed files in its metadata
    log; a restarted query rewrites nothing already committed and readers
    only see committed files, so no row is emitted twice.
    """
    rows = panel_from_stages(cases, covid19_tests, stages, cfg, sort=False)
    query = (rows.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start(f"{out_dir}/panel"))
    query.awaitTermination()
    return cases.sparkSession.read.parquet(f"{out_dir}/panel")


def _panel_sql() -> str:
    from tessera.plans.staged import PANEL_FROM_SOURCES_SQL
    return PANEL_FROM_SOURCES_SQL


# Reference SQL (DuckDB dialect): after the whole stream, the table holds the panel's rows.
CASES_STREAM_PANEL_SQL = _panel_sql()
