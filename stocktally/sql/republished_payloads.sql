-- Equal non-empty payload texts published under two or more message ids.
SELECT min(seq) AS first_seq,
       count(DISTINCT msg_id) AS msg_ids,
       count(*) AS deliveries,
       min(arrival_ts) AS first_arrival,
       max(arrival_ts) AS last_arrival
FROM cdc_messages
WHERE payload IS NOT NULL AND payload <> ''
GROUP BY payload
HAVING count(DISTINCT msg_id) >= 2
