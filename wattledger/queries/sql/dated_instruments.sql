-- Slips and transfers with their billing, as of each run date.
SELECT s.as_of, 'boleto' AS instrument_type, CAST(bank_slip_id AS VARCHAR) AS instrument_id, s.source,
       e.source_id AS billing_id, place_id, status, s.create_at, due_date, payment_date, amount,
       COLUMNS('bank_slip_((expected|paid)_.*)') AS "\1", receiver_id, receiver_type, s.ingestion_time, s._ingested_at
FROM dated_bank_slips s
JOIN dated_edges e ON e.as_of = s.as_of AND e.target = s.source AND source_type = 'billing' AND target_type = 'boleto'
QUALIFY row_number() OVER (PARTITION BY s.as_of, bank_slip_id ORDER BY e.source_id DESC) = 1
UNION ALL
SELECT as_of, 'pix', pix_id, source, billing_id, place_id, status, create_at, due_date, payment_date, amount,
       COLUMNS('pix_(expected|paid)_.*'), receiver_id, receiver_type, ingestion_time, _ingested_at
FROM dated_instant_payments
