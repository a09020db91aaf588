"""Streaming arrival cut-off: a journey's output stops once it reaches its destination.

Steps and journeys both arrive as streams, in any order; a micro-batch's steps
are taken by seq. Once the journey is known, each new step is emitted with the
position that all steps up to its seq add up to. The first one at or beyond the
destination latitude ends the journey: neither it nor any later-arriving step
is emitted, and of the state only a flag stays. Before that, repeated steps are
dropped and late ones are emitted like any other; a position is as exact as the
steps that have come by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..feeds import JOURNEY_SCHEMA, STEP_SCHEMA
from ..sources.tables import stream_parquet, table_path
from .batches import write_batch
from .ingest import read_batches

OUTPUT_SCHEMA = T.StructType([
    T.StructField("journey_id", T.LongType()), T.StructField("seq", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])

# Steps 1 to ``upto`` have all come; of them only the sums are kept. The lists hold
# steps beyond a gap, or all steps while their journey is not known.
STATE_SCHEMA = T.StructType([
    T.StructField("arrived", T.BooleanType()), T.StructField("known", T.BooleanType()),
    *(T.StructField(c, T.DoubleType()) for c in ("origin_lat", "origin_lon", "dest_lat")),
    *(T.StructField(c, T.LongType()) for c in ("upto", "lat", "lon")),
    *(T.StructField(c, T.ArrayType(T.LongType())) for c in ("seqs", "dlats", "dlons"))])
_NEW = (False, False, None, None, None, 0, 0, 0, [], [], [])
_FLAG = (True, *_NEW[1:])


def _cut(key: tuple, chunks: Iterator[pd.DataFrame], st: GroupState) -> Iterator[pd.DataFrame]:
    arrived, was_known, *place, upto, lat0, lon0, seqs, dlats, dlons = st.get if st.exists else _NEW
    rows = pd.concat(list(chunks), ignore_index=True)
    if arrived:
        return
    journeys, known = rows[rows["seq"].isna()], was_known
    if not was_known and len(journeys):
        known, place = True, [None if pd.isna(x) else float(x) for x in journeys[
            ["origin_lat", "origin_lon", "dest_lat"]].iloc[0]]
    steps = rows.dropna(subset=["seq"])[["seq", "dlat_e6", "dlon_e6"]].fillna(0).astype("int64")
    steps = steps[(steps["seq"] > upto) | (steps["seq"] < 1)]
    waiting = pd.DataFrame({"seq": list(seqs), "dlat_e6": list(dlats), "dlon_e6": list(dlons)},
                           dtype="int64")
    track = pd.concat([waiting.assign(new=not was_known), steps.assign(new=True)])
    track = track.drop_duplicates("seq").sort_values("seq")
    origin_lat, origin_lon, dest = place
    lats = lat0 + track["dlat_e6"].cumsum().to_numpy()
    lons = lon0 + track["dlon_e6"].cumsum().to_numpy()
    out = track["new"].to_numpy(dtype=bool)
    if known and origin_lat is not None and origin_lon is not None and len(track):
        lat = (round(origin_lat * 1_000_000) + lats) / 1e6
        lon = (round(origin_lon * 1_000_000) + lons) / 1e6
        if dest is not None:
            hit = out & (lat >= dest if dest > origin_lat else lat <= dest)
            if hit.any():
                arrived, out = True, out & (np.arange(len(track)) < np.argmax(hit))
        if out.any():
            yield pd.DataFrame({"journey_id": key[0], "seq": track["seq"].to_numpy()[out],
                                "latitude": lat[out], "longitude": lon[out]})
    if arrived:
        st.update(_FLAG)
        return
    done = 0
    if known and (not len(track) or track["seq"].iloc[0] > 0):
        done = int((track["seq"].to_numpy() == upto + 1 + np.arange(len(track))).cumprod().sum())
    if done:
        upto, lat0, lon0 = upto + done, int(lats[done - 1]), int(lons[done - 1])
    st.update((False, known, *place, upto, lat0, lon0, *(
        track[c].tolist()[done:] for c in ("seq", "dlat_e6", "dlon_e6"))))


def until_arrival_stream(steps: DataFrame, journeys: DataFrame) -> DataFrame:
    """Streams of steps and journeys to steps cut at each first arrival (append output)."""
    steps = steps.where("seq IS NOT NULL").select("journey_id", "seq", "dlat_e6", "dlon_e6")
    journeys = journeys.select("journey_id", "origin_lat", "origin_lon", "dest_lat")
    both = steps.unionByName(journeys, allowMissingColumns=True)
    return both.groupBy("journey_id").applyInPandasWithState(
        _cut, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def stream_until_arrival(spark: SparkSession, root: str, out_dir: str,
                         available_now: bool = True, processing_time: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    steps = stream_parquet(spark, table_path(root, "journey_steps"), STEP_SCHEMA, max_files)
    cut = until_arrival_stream(steps, stream_parquet(
        spark, table_path(root, "journeys"), JOURNEY_SCHEMA))
    path = f"{out_dir}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    w = (cut.writeStream.outputMode("append").foreachBatch(write)
         .option("checkpointLocation", f"{out_dir}/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(
        processingTime=processing_time or "5 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return read_batches(spark, path, OUTPUT_SCHEMA)
