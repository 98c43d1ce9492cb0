-- Every raw row of the instant payments, cleaned and typed.
SELECT @text(source) AS source, @text(pix_id) AS pix_id, @time(create_at) AS create_at, @text(status) AS status,
       @cents(amount) AS amount, @date(due_date) AS due_date, @text(COLUMNS('place_id|receiver_.*')) AS "\0",
       @cents(COLUMNS('pix_(expected|paid)_.*')) AS "\0", @date(payment_date) AS payment_date,
       @text(COLUMNS('billing_id|pix_code|tx_id')) AS "\0",
       @time(ingestion_time) AS ingestion_time, @utc(_ingested_at) AS _ingested_at
FROM finance_pixs
