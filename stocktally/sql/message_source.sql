-- The raw messages, unchanged.
SELECT seq, msg_id, publish_ts, arrival_ts, payload FROM cdc_messages
