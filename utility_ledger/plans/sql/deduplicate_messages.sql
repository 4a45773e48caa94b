-- One row per message id with the number of copies.
SELECT message_id, any_value(kind) AS kind, any_value(ts) AS ts, any_value(body) AS body,
       CAST(count(*) AS INTEGER) AS copies
FROM queue_messages GROUP BY message_id
