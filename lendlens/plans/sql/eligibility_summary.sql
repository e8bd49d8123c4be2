-- Per list and month: rows, customers, passed, uploaded and both on one row.
SELECT list_name, strftime(business_date, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT CASE WHEN starts_with(waterfall_failure_step, '99.') THEN customer_id END) AS BIGINT) AS passed,
       CAST(count(DISTINCT CASE WHEN flag_offer_upload = 'Yes' THEN customer_id END) AS BIGINT) AS uploaded,
       CAST(count(DISTINCT CASE WHEN starts_with(waterfall_failure_step, '99.') AND flag_offer_upload = 'Yes'
                                THEN customer_id END) AS BIGINT) AS passed_uploaded
FROM eligibility_lists GROUP BY ALL
