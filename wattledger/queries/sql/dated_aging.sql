-- Payment aging, as of each run date.
SELECT as_of, billing_id, coalesce(due_date, original_due_date) AS due_on, due_on + 60 AS deadline,
       CAST(billing_payment_date AS DATE) AS paid_on, @month(paid_on) AS cash_month, paid_on - due_on AS days_to_pay,
       CASE WHEN days_to_pay > 60 THEN 'atraso_acima_60' WHEN days_to_pay > 30 THEN 'atraso_31_60'
            WHEN days_to_pay > 0 THEN 'atraso_1_30' WHEN days_to_pay <= 0 THEN 'em_dia'
            WHEN paid_on IS NULL THEN 'pendente' ELSE 'vencimento_ausente' END AS bucket,
       create_at IS NOT NULL AS issued, (lower(status) = 'paid' OR paid_on IS NOT NULL) IS TRUE AS paid,
       (days_to_pay <= 60) IS TRUE AS on_time, (days_to_pay > 60) IS TRUE AS late,
       amount AS billing_amount, billing_paid_total AS paid_total, billing_paid_interest AS interest,
       billing_paid_fine AS fine, paid_total - coalesce(interest, 0) - coalesce(fine, 0) AS principal, _ingested_at
FROM dated_billings
