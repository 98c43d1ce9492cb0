-- Slips and transfers in one shape, by graph node.
SELECT 'boleto' AS kind, source AS instrument_node, bank_slip_id, NULL AS pix_id, status, due_date, payment_date,
       create_at, _ingested_at, COLUMNS('bank_slip_(paid_.*)') AS "\1"
FROM load_bank_slips
UNION ALL
SELECT 'pix', source, NULL, pix_id, status, due_date, payment_date, create_at, _ingested_at, COLUMNS('pix_paid_.*')
FROM load_instant_payments
