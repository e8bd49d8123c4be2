-- Facilities per date only in the master, only in the vintage panel, in both, and with differing limits.
WITH l AS (SELECT facility_reference, business_date, max(plafond_awal) AS pa
           FROM (SELECT DISTINCT facility_reference, business_date, plafond_awal FROM loan_facilities) GROUP BY ALL),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_reference, business_date ORDER BY loaded_at DESC) AS rn
                     FROM loan_vintage) WHERE rn = 1),
r AS (SELECT facility_reference, business_date, max(plafond_facility) AS pf FROM v GROUP BY ALL),
j AS (SELECT COALESCE(l.business_date, r.business_date) AS business_date, l.facility_reference IS NOT NULL AS inl,
             r.facility_reference IS NOT NULL AS inr, l.pa, r.pf
      FROM l FULL JOIN r ON l.facility_reference = r.facility_reference AND l.business_date = r.business_date)
SELECT business_date, CAST(count(*) FILTER (WHERE inl AND NOT inr) AS BIGINT) AS left_only,
       CAST(count(*) FILTER (WHERE inr AND NOT inl) AS BIGINT) AS right_only,
       CAST(count(*) FILTER (WHERE inl AND inr) AS BIGINT) AS both,
       CAST(count(*) FILTER (WHERE inl AND inr AND NOT COALESCE(pa = pf, false)) AS BIGINT) AS limit_mismatch
FROM j GROUP BY 1
