-- Each user's distinct events, cut where 30 minutes or more pass without one.
WITH gaps AS (
    SELECT user_id, ts, event_type,
           CASE WHEN ts < lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
    FROM (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS number FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS events,
       (count(*) FILTER (event_type = 'purchase'))::BIGINT AS purchases
FROM numbered
GROUP BY user_id, number
