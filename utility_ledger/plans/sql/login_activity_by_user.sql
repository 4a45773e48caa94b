WITH attempts AS (
    SELECT DISTINCT message_id, user_id, decided_at, coalesce(outcome = 'ok', false) AS ok FROM logins WHERE user_id IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (ok) OVER (PARTITION BY user_id ORDER BY decided_at, message_id) AS run FROM attempts
), lengths AS (
    SELECT user_id, run, count(*) FILTER (NOT ok) AS failed, count(*) FILTER (ok) AS passed, max(decided_at) FILTER (ok) AS last_ok
    FROM runs GROUP BY user_id, run
)
SELECT u.id AS user_id, coalesce(sum(passed), 0)::BIGINT AS logins, coalesce(sum(failed), 0)::BIGINT AS failures,
       max(last_ok) AS last_login, coalesce(max(failed), 0)::BIGINT AS longest_failure_run
FROM (SELECT DISTINCT id FROM users) u LEFT JOIN lengths l ON l.user_id = u.id
GROUP BY u.id
