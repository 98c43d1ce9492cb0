SELECT link, attribute, count(*) AS pairs, @count(agrees) AS agreeing, @count(NOT agrees) AS differing,
       @count(agrees IS NULL) AS undecided
FROM (
    SELECT 'charge_billing' AS link, unnest(['amount', 'status', 'place', 'payment_date']) AS attribute,
           unnest([h.amount = b.amount, h.status = b.status, h.place_id = b.place_id,
                   payment_date = CAST(billing_payment_date AS DATE)]) AS agrees
    FROM load_charges h JOIN load_billings b USING (billing_id)
    UNION ALL
    SELECT 'charge_customer', 'amount', abs(amount - gmv_real_oficial_brl) <= 0.02
    FROM load_charges
    JOIN load_customer_months ON numero_instalacao = disco_consumer_unit_id AND mes_referencia = reference_month
    UNION ALL
    SELECT 'instrument_billing', unnest(['amount', 'place', 'paid_total', 'principal']),
           unnest([i.amount = b.amount, i.place_id = b.place_id, paid_total = billing_paid_total,
                   paid_total - paid_interest - paid_fine = b.amount])
    FROM payment_instruments i JOIN load_billings b USING (billing_id) WHERE i.status = 'paid'
)
GROUP BY ALL
