"""Streaming queries that keep conditions, forecasts and risk alerts up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazecast.columns import KEY, PM25, ROLLING_MEAN, SENSOR_MEASURES, WINDOW_ROWS
from hazecast.operators.latest import last_rows
from hazecast.operators.series import WholeSeries
from hazecast.plans.risk import band_history, is_band_change
from hazecast.plans.serving import (
    get_current_conditions,
    build_forecast_report,
    get_scoring_context,
)
from hazecast.session import cached
from hazecast.storage.workspace import Workspace
from hazecast.streaming.context import AFFECTED, IndexedSeries
from hazecast.streaming.runner import start_stream
from hazecast.streaming.totals import add_totals, batch_totals, totals_schema

CONDITIONS = "conditions"
FORECASTS = "forecasts"
RISK_ALERTS = "risk_alerts"

_ALERT_COLUMNS = (*KEY, ROLLING_MEAN, "previous_band", "risk_band")


def maintain_conditions(
    readings: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``conditions`` table with each station's latest measurements and latest PM2.5 change.

    State is bounded: it holds the totals for each station's last two timestamps, plus each measure's latest
    value before them. Evicted values cannot affect future results.
    """
    state = workspace.get_or_create_table(
        f"{CONDITIONS}_state", totals_schema(readings), by="none"
    )

    def compute_conditions() -> DataFrame:
        return get_current_conditions(state.read(), SENSOR_MEASURES)

    conditions_table = workspace.get_or_create_station_table(
        CONDITIONS, compute_conditions().schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_rows = batch_df.count()

        def merge_state(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return last_rows(
                add_totals(existing_df, incoming_df, batch_id, n_rows),
                2,
                values_of=SENSOR_MEASURES,
            )

        state.merge(
            batch_totals(batch_df, batch_id, max_delay_hours=None, n_rows=n_rows),
            merge_state,
        )
        conditions_table.upsert(compute_conditions())

    return start_stream(
        readings, process_batch, workspace.stream_checkpoint(CONDITIONS), every
    )


def maintain_forecasts(
    rows: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``forecasts`` table from a wide-format stream, scoring each batch with the latest published model.

    State is bounded: it holds only the rows that ``get_scoring_context`` returns for each station.
    """
    state = workspace.get_or_create_table(f"{FORECASTS}_state", rows.schema, by="none")
    forecasts_table = workspace.get_or_create_station_table(
        FORECASTS, build_forecast_report(state.read(), None).schema
    )

    def merge_state(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return get_scoring_context(
            existing_df.unionByName(incoming_df).dropDuplicates(list(KEY))
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        state.merge(batch_df, merge_state)
        forecasts_table.upsert(
            build_forecast_report(state.read(), workspace.models.load())
        )

    return start_stream(
        rows, process_batch, workspace.stream_checkpoint(FORECASTS), every
    )


def maintain_risk_alerts(
    rows: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``risk_alerts`` table with the rows where a station's rolling mean changes risk band.

    A late row affects the rolling means of the following window of rows, and therefore the alerts up to the next
    row with a non-null band. These are recomputed, and alerts that no longer apply are deleted.
    """
    pm25_df = rows.select(*KEY, PM25)
    state = IndexedSeries(
        workspace, f"{RISK_ALERTS}_state", pm25_df.schema, anchor=PM25
    )
    schema = (
        band_history(state.table.read([]), series=WholeSeries())
        .select(*_ALERT_COLUMNS)
        .schema
    )
    alerts_table = workspace.get_or_create_table(RISK_ALERTS, schema)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.dropDuplicates(list(KEY))) as incoming_df:
            if not incoming_df.count():
                return
            state.table.upsert(incoming_df)
            with cached(state.around(incoming_df, WINDOW_ROWS).rows) as context_df:
                alerts_table.upsert(
                    band_history(context_df).filter(AFFECTED).select(*_ALERT_COLUMNS),
                    keep=is_band_change(),
                )

    return start_stream(
        pm25_df, process_batch, workspace.stream_checkpoint(RISK_ALERTS), every
    )
