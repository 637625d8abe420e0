-- Message ids delivered more than once, with spread and payload equality.
SELECT msg_id,
       count(*) AS deliveries,
       min(arrival_ts) AS first_arrival,
       max(arrival_ts) AS last_arrival,
       (count(payload) = 0) OR (count(payload) = count(*) AND min(payload) = max(payload)) AS same_payload
FROM cdc_messages
GROUP BY msg_id
HAVING count(*) >= 2
