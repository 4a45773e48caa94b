-- Each user's existing apartments, ascending.
SELECT u.id AS user_id,
       COALESCE((SELECT list_sort(list_distinct(list(o.apart_id)))
                 FROM ownerships o JOIN apartments a ON a.id = o.apart_id
                 WHERE o.user_id = u.id), CAST([] AS BIGINT[])) AS apartments
FROM users u
