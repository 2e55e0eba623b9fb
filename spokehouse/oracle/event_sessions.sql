-- Visits: runs of a user's events with no gap above 30 minutes.
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       count(DISTINCT event_id) AS events,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS purchases
FROM (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM (
        SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
        FROM events
        WHERE user_id IS NOT NULL AND ts IS NOT NULL
    ) marked
) numbered
GROUP BY user_id, visit
