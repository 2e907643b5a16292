"""Input table schemas. Timestamps are in the stores' local time."""

SCHEMAS = {
    "stores": "store_id BIGINT, store_name STRING, territory STRING, store_format STRING, floor_m2 INT",
    "doors": (
        "door_name STRING, store_id BIGINT, avg_door_passes INT, std_door_passes INT, "
        "pct_dysfunction DOUBLE, pct_breakdown DOUBLE"
    ),
    "door_changes": (
        "change_id BIGINT, door_name STRING, changed_at TIMESTAMP_NTZ, change_kind STRING, store_id BIGINT, "
        "avg_door_passes INT, std_door_passes INT, pct_dysfunction DOUBLE, pct_breakdown DOUBLE"
    ),
    "passages": "passage_id BIGINT, door_name STRING, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ",
    "measurements": (
        "measurement_id BIGINT, door_name STRING, open_date DATE, hour INT, raw_visits DOUBLE, "
        "received_at TIMESTAMP_NTZ"
    ),
    "readings": (
        "reading_id BIGINT, door_name STRING, open_date DATE, hour INT, visits_nb DOUBLE, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "payloads": "payload_id BIGINT, fetched_at TIMESTAMP_NTZ, value STRING",
    "requests": (
        "request_id BIGINT, door_name STRING, date_text STRING, caller_id BIGINT, requested_at TIMESTAMP_NTZ"
    ),
    "inspections": "inspection_id BIGINT, door_name STRING, open_date DATE, hour INT, verdict STRING",
}
