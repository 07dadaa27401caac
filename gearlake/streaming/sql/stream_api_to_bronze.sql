SELECT * RENAME (fetched_at AS dt_insert) FROM $response_records
