WITH {parsed_events}
SELECT event_id, event_time, 'lake-raw' AS bucket, object_key FROM arrival_deliveries
