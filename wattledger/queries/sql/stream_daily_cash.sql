SELECT paid_on, billing_receiver_id AS receiver, count(*) AS billings, @count(late) AS late_count,
       @total(paid_total) AS paid_total, @total(principal) AS principal, @total(interest) + @total(fine) AS penalties,
       @total(if(late, principal, 0)) AS late_principal
FROM payment_aging JOIN load_billings USING (billing_id) WHERE paid_on IS NOT NULL GROUP BY ALL
