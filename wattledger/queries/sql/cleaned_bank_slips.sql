-- Every raw row of the bank slips, cleaned and typed.
SELECT @text(source) AS source, bank_slip_id, @time(create_at) AS create_at, @cents(amount) AS amount,
       @text(place_id) AS place_id, @date(due_date) AS due_date, our_number, @text(COLUMNS('receiver_.*')) AS "\0",
       @cents(COLUMNS('bank_slip_(expected|paid)_.*')) AS "\0", @date(payment_date) AS payment_date,
       @text(status) AS status, @time(ingestion_time) AS ingestion_time, @utc(_ingested_at) AS _ingested_at
FROM finance_boletos
