-- Per customer and month: app events in the month, trailing two and three months, and ever.
WITH e AS (SELECT DISTINCT * FROM app_events WHERE customer_id IS NOT NULL),
m AS (
    SELECT customer_id, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS month,
           CAST(count(*) AS BIGINT) AS events_m0
    FROM e GROUP BY ALL
)
SELECT a.customer_id, a.month, a.events_m0,
       CAST(sum(b.events_m0) FILTER (WHERE b.month >= a.month - INTERVAL 1 MONTH) AS BIGINT) AS events_m1,
       CAST(sum(b.events_m0) FILTER (WHERE b.month >= a.month - INTERVAL 2 MONTH) AS BIGINT) AS events_m2,
       CAST(sum(b.events_m0) AS BIGINT) AS events_ever
FROM m a JOIN m b ON a.customer_id = b.customer_id AND b.month <= a.month
GROUP BY a.customer_id, a.month, a.events_m0
