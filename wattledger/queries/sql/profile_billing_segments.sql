SELECT dimension, segment, count(*) AS billings, @count(billing_payment_date IS NULL) AS no_payment_date,
       @count(billing_paid_total IS NULL) AS no_paid_total, @count(due_date <> original_due_date) AS due_changed,
       sum(amount) AS amount
FROM (
    SELECT *, unnest(['status', 'receiver_type', 'receiver', 'reschedules', 'id_month']) AS dimension,
           unnest([status, billing_receiver_type, billing_receiver_id, CAST(billing_rescheduled_times AS VARCHAR),
                   nullif(regexp_extract(billing_id, '#(\d{4}-\d\d-\d\d)$', 1), '')]) AS segment
    FROM load_billings
)
GROUP BY ALL
