-- Pattern classes of reminder links and call dates: counts, shares, lengths and extractability.
WITH x AS (
    SELECT 'deep_link' AS check_name,
           CASE WHEN deep_link IS NULL THEN 'null' WHEN regexp_matches(deep_link, 'dealRef=[A-Za-z0-9]') THEN 'dealRef'
                WHEN regexp_matches(deep_link, 'ref=[A-Za-z0-9]') THEN 'ref' ELSE 'no_id' END AS class, length(deep_link) AS l
    FROM notifications
    UNION ALL
    SELECT 'call_date',
           CASE WHEN regexp_full_match(call_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso_date'
                WHEN regexp_full_match(call_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'dmy_date'
                WHEN regexp_full_match(call_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'timestamp'
                WHEN call_date IS NULL OR trim(call_date) = '' THEN 'empty' ELSE 'other' END, length(call_date)
    FROM collection_calls
),
a AS (SELECT check_name, class, CAST(count(*) AS BIGINT) AS rows, CAST(min(l) AS BIGINT) AS min_len,
             CAST(max(l) AS BIGINT) AS max_len FROM x GROUP BY ALL)
SELECT check_name, class, rows, 100.0 * rows / sum(rows) OVER (PARTITION BY check_name) AS pct, min_len, max_len,
       class IN ('dealRef', 'iso_date', 'dmy_date', 'timestamp') AS extractable
FROM a
