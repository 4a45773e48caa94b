-- Delivery state per message from its receipts.
WITH d AS (SELECT DISTINCT message_id, attempt, ok FROM deliveries)
SELECT message_id,
       CAST(count(DISTINCT attempt) FILTER (WHERE NOT ok) AS INTEGER) AS failures,
       CASE WHEN bool_or(ok) THEN 'done'
            WHEN count(DISTINCT attempt) FILTER (WHERE NOT ok) >= 5 THEN 'dead'
            ELSE 'retry' END AS state
FROM d GROUP BY message_id
