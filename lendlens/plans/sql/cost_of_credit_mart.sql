-- Facility x month-end cost-of-credit mart with write-off overrides.
WITH vint AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
        FROM loan_vintage) WHERE rn = 1
),
rows AS (
    SELECT *, COALESCE(dpd, 0) AS d, -outstanding_balance AS bal,
           max(COALESCE(dpd, 0)) OVER (PARTITION BY deal_reference ORDER BY business_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dpd_ever
    FROM vint
),
roll AS (
    SELECT facility_reference, business_date,
           count(*) FILTER (WHERE loan_status = 'ACTIVE') AS active_loans, max(d) AS worst_dpd, sum(bal) AS outstanding,
           sum(COALESCE(ckpn_drawn, 0) + COALESCE(ckpn_undrawn, 0)) AS provision,
           sum(CASE WHEN d > 30 THEN bal ELSE 0 END) AS bal_30dpd,
           sum(CASE WHEN dpd_ever > 30 THEN bal ELSE 0 END) AS bal_30dpd_ever
    FROM rows GROUP BY ALL
),
wo_rows AS (SELECT * FROM vint WHERE writeoff_date IS NOT NULL),
wo_month AS (
    SELECT facility_reference, sum(-principal_wo) + sum(-interest_wo) AS amt
    FROM wo_rows WHERE date_trunc('month', business_date) = date_trunc('month', writeoff_date)
    GROUP BY facility_reference, strftime(writeoff_date, '%Y-%m')
),
life AS (SELECT facility_reference, sum(amt) AS lifetime_wo_amount FROM wo_month GROUP BY 1),
first_wo AS (SELECT facility_reference, min(writeoff_date) AS fw FROM wo_rows GROUP BY 1),
ids AS (SELECT customer_id AS cif, max(id_number) AS id_number FROM bank_customers WHERE id_number IS NOT NULL GROUP BY 1),
fac AS (SELECT DISTINCT facility_reference, business_date, cif, facility_type, plafond, plafond_awal, start_date, maturity_date
        FROM loan_facilities)
SELECT f.facility_reference, f.business_date, f.cif, ids.id_number, f.facility_type, f.plafond,
       CAST((year(f.business_date) - year(f.start_date)) * 12 + month(f.business_date) - month(f.start_date) AS BIGINT) AS mob,
       CAST((year(f.maturity_date) - year(f.start_date)) * 12 + month(f.maturity_date) - month(f.start_date) AS BIGINT)
         AS tenor_months,
       CASE WHEN COALESCE(w.fw <= f.business_date, false) THEN 'WO' WHEN r.active_loans > 0 THEN 'ACTIVE' ELSE 'INACTIVE' END
         AS fac_status,
       r.outstanding,
       CAST(r.outstanding AS DOUBLE) / NULLIF(CAST(greatest(f.plafond, f.plafond_awal) AS DOUBLE), 0) AS utilisation,
       CAST(CASE WHEN r.worst_dpd IS NULL THEN NULL WHEN r.worst_dpd <= 0 THEN 0 WHEN r.worst_dpd <= 30 THEN 1
                 WHEN r.worst_dpd <= 60 THEN 2 WHEN r.worst_dpd <= 90 THEN 3 WHEN r.worst_dpd <= 120 THEN 4
                 WHEN r.worst_dpd <= 150 THEN 5 WHEN r.worst_dpd <= 180 THEN 6 ELSE 7 END AS BIGINT) AS dpd_bucket,
       r.provision,
       CASE WHEN COALESCE(date_trunc('month', w.fw) <= date_trunc('month', f.business_date), false)
                 AND l.lifetime_wo_amount IS NOT NULL THEN l.lifetime_wo_amount ELSE r.bal_30dpd END AS bal_30dpd,
       CASE WHEN COALESCE(date_trunc('month', w.fw) <= date_trunc('month', f.business_date), false)
                 AND l.lifetime_wo_amount IS NOT NULL THEN l.lifetime_wo_amount ELSE r.bal_30dpd_ever END AS bal_30dpd_ever
FROM fac f
LEFT JOIN ids USING (cif)
LEFT JOIN roll r ON r.facility_reference = f.facility_reference AND r.business_date = f.business_date
LEFT JOIN first_wo w ON w.facility_reference = f.facility_reference
LEFT JOIN life l ON l.facility_reference = f.facility_reference
