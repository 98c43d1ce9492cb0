-- Every raw row of the charges, cleaned and typed.
SELECT @text(source) AS source, @text(charge_id) AS charge_id, @time(create_at) AS create_at,
       @date(payment_date) AS payment_date, @cents(COLUMNS('.*amount.*')) AS "\0",
       @text(COLUMNS('billing_plan_id|place_id|disco_consumer_unit_id')) AS "\0",
       upper(@text(distribution_company)) AS distribution_company, @date(reference_month) AS reference_month,
       pipedrive_id, @text(COLUMNS('product|charge_provider_type|status|subscriber_.*')) AS "\0",
       @time(cancelled_at) AS cancelled_at,
       @text(COLUMNS('^(cancellation_.*|cancelled_by|type|billing_id|subscription_id)$')) AS "\0",
       @time(ingestion_time) AS ingestion_time, @utc(_ingested_at) AS _ingested_at
FROM finance_charges
