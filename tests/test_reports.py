import os

import pytest

from urbanflow.plans import formats, incidents, journeys, rollups, ticks

from support import assert_same_rows, data_root, duck_frame

CASES = [
    (ticks.tick_join, ticks.TICK_JOIN_SQL),
    (ticks.speed_by_weather_condition, ticks.SPEED_BY_WEATHER_CONDITION_SQL),
    (ticks.incident_weather_crosstab, ticks.INCIDENT_WEATHER_CROSSTAB_SQL),
    (incidents.incident_latest_status, incidents.INCIDENT_LATEST_STATUS_SQL),
    (incidents.open_incidents, incidents.OPEN_INCIDENTS_SQL),
    (incidents.incident_resolution_time, incidents.INCIDENT_RESOLUTION_TIME_SQL),
    (journeys.rebuild_clock, journeys.REBUILD_CLOCK_SQL),
    (journeys.rebuild_track, journeys.REBUILD_TRACK_SQL),
    (journeys.until_arrival, journeys.UNTIL_ARRIVAL_SQL),
    (journeys.journey_arrival, journeys.JOURNEY_ARRIVAL_SQL),
    (journeys.journey_distance, journeys.JOURNEY_DISTANCE_SQL),
    (journeys.at_destination, journeys.AT_DESTINATION_SQL),
    (formats.parse_location, formats.PARSE_LOCATION_SQL),
    (formats.format_journey_locations, formats.FORMAT_LOCATION_SQL),
    (formats.format_event_times, formats.FORMAT_EVENT_TIME_SQL),
    (rollups.feed_counts_rollup, rollups.FEED_COUNTS_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, root), duck_frame(root, sql))
