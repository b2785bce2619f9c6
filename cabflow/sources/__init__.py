"""Readers and writers with declared schemas."""

from cabflow.sources.tables import (
    read_table, table_path, zones, zone_aliases,
    weather_responses, road_nodes, road_ways, place_names, route_requests,
)
from cabflow.sources.trip_files import raw_trips, registered_files, stored_trips, trips, trips_between
