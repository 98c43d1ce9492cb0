SELECT 'charge' AS entity, status, count(*) AS row_count, @count(payment_date IS NULL) AS no_payment_date,
       NULL AS no_expected_total, NULL AS no_paid_total, count(cancelled_at) AS with_cancel_date
FROM load_charges GROUP BY status
UNION ALL
SELECT 'boleto', status, count(*), @count(payment_date IS NULL), @count(bank_slip_expected_total IS NULL),
       @count(bank_slip_paid_total IS NULL), NULL
FROM load_bank_slips GROUP BY status
UNION ALL
SELECT 'pix', status, count(*), @count(payment_date IS NULL), @count(pix_expected_total IS NULL),
       @count(pix_paid_total IS NULL), NULL
FROM load_instant_payments GROUP BY status
