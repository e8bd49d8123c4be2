-- Per vendor: call rows matching a known loan as typed and after cleaning the key.
WITH loans AS (SELECT DISTINCT deal_reference FROM loan_vintage WHERE deal_reference IS NOT NULL),
c AS (
    SELECT vendor_name,
           card_no IN (SELECT deal_reference FROM loans) AS raw_hit,
           upper(trim(card_no)) IN (SELECT deal_reference FROM loans) AS clean_hit
    FROM collection_calls
)
SELECT vendor_name, CAST(count(*) AS BIGINT) AS calls,
       CAST(count(*) FILTER (WHERE raw_hit) AS BIGINT) AS matched_raw,
       CAST(count(*) FILTER (WHERE clean_hit) AS BIGINT) AS matched_clean,
       round(100.0 * count(*) FILTER (WHERE clean_hit) / count(*), 2) AS match_pct,
       CAST(count(*) FILTER (WHERE clean_hit) - count(*) FILTER (WHERE raw_hit) AS BIGINT) AS unmatched_case_or_space,
       CAST(count(*) - count(*) FILTER (WHERE clean_hit) AS BIGINT) AS unmatched
FROM c GROUP BY vendor_name
