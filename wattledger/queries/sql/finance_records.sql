-- Billings, charges, slips and transfers in one shape.
SELECT 'billing' AS entity, billing_id AS entity_id, source, status, COLUMNS('.*amount.*'),
       COLUMNS('billing_((expected|paid)_.*)') AS "\1"
FROM load_billings
UNION ALL BY NAME
SELECT 'charge' AS entity, charge_id AS entity_id, source, status, billing_id, COLUMNS('.*amount.*') FROM load_charges
UNION ALL BY NAME
SELECT 'boleto' AS entity, CAST(bank_slip_id AS VARCHAR) AS entity_id, source, status, amount,
       COLUMNS('bank_slip_((expected|paid)_.*)') AS "\1"
FROM load_bank_slips
UNION ALL BY NAME
SELECT 'pix' AS entity, pix_id AS entity_id, source, status, billing_id, amount,
       COLUMNS('pix_((expected|paid)_.*)') AS "\1"
FROM load_instant_payments
