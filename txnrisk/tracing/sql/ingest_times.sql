SELECT record_id, ts, received_at, TIMESTAMP '2025-11-01 12:00:00' AS ingest_ts FROM {{scored_archive}}
