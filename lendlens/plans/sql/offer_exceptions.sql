-- Agreed offers never followed by a facility, or whose person's facility started in an earlier month.
WITH ag AS (SELECT * FROM (
        SELECT DISTINCT loan_offer_id, customer_id, created_at, agreement_agreed_at, event_time FROM loan_offers
        WHERE agreement_agreed_at IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY loan_offer_id ORDER BY event_time DESC, customer_id, created_at,
                                 agreement_agreed_at) = 1),
links AS (SELECT DISTINCT customer_id, id_number FROM bank_customers WHERE id_number IS NOT NULL AND customer_id IS NOT NULL),
fac AS (SELECT DISTINCT l.id_number, f.start_date FROM (SELECT DISTINCT facility_reference, cif, start_date FROM loan_facilities) f
        JOIN links l ON l.customer_id = f.cif),
p AS (SELECT a.loan_offer_id,
             min(x.start_date) FILTER (WHERE x.start_date >= CAST(timezone('UTC', a.created_at) AS DATE)) AS after_d,
             max(x.start_date) FILTER (WHERE x.start_date < CAST(timezone('UTC', a.created_at) AS DATE)) AS before_d
      FROM ag a JOIN links l USING (customer_id) JOIN fac x USING (id_number) GROUP BY 1),
e AS (SELECT a.loan_offer_id, a.customer_id, a.created_at, a.agreement_agreed_at, p.before_d,
             CASE WHEN p.after_d IS NULL AND p.before_d IS NULL THEN 'agreed_not_disbursed'
                  WHEN p.after_d IS NULL AND date_trunc('month', p.before_d) < date_trunc('month', timezone('UTC', a.created_at))
                       THEN 'disbursed_before_offer' END AS exception
      FROM ag a LEFT JOIN p USING (loan_offer_id))
SELECT loan_offer_id, customer_id, created_at, agreement_agreed_at, exception, before_d AS last_start_before
FROM e WHERE exception IS NOT NULL
