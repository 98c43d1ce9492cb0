SELECT charge_id, billing_id, disco_consumer_unit_id, reference_month, status, payment_date, amount, _ingested_at
FROM load_charges
