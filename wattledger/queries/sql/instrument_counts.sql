SELECT billing_id, count(*) AS instruments, @count(instrument_type = 'boleto') AS slips,
       @count(instrument_type = 'pix') AS pixs, @count(lower(status) = 'paid') AS paid_instruments,
       max(_ingested_at) AS instruments_ingested_at
FROM payment_instruments GROUP BY ALL
