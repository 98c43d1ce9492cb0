SELECT billing_id, @count(instrument_type = 'boleto') AS paid_slips, @count(instrument_type = 'pix') AS paid_pixs,
       min(payment_date) AS first_paid_on, max(payment_date) AS last_paid_on, @total(paid_total) AS instruments_total,
       max(billing_paid_total) AS billing_total, instruments_total - coalesce(billing_total, 0) AS excess
FROM payment_instruments i LEFT JOIN load_billings USING (billing_id)
WHERE lower(i.status) = 'paid' GROUP BY billing_id HAVING count(*) > 1
