-- Every raw row of the billings, cleaned and typed.
SELECT @text(COLUMNS('^(source|billing_id|place_id)$')) AS "\0", @cents(COLUMNS('.*amount.*')) AS "\0",
       @text(status) AS status, @time(create_at) AS create_at, @date(COLUMNS('.*due_date')) AS "\0",
       @time(billing_payment_date) AS billing_payment_date, @text(billing_energy_farm_id) AS billing_energy_farm_id,
       billing_rescheduled_times, @time(cancelled_at) AS cancelled_at,
       @text(COLUMNS('cancellation_.*|cancelled_by')) AS "\0", @cents(COLUMNS('billing_(expected|paid)_.*')) AS "\0",
       @text(COLUMNS('billing_receiver_.*')) AS "\0",
       @time(ingestion_time) AS ingestion_time, @utc(_ingested_at) AS _ingested_at
FROM finance_billings
