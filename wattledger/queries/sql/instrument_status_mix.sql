SELECT * EXCLUDE (billing_id), count(*) AS billings
FROM (
    SELECT billing_id, b.status AS billing_status, @count(i.status = 'paid' AND kind = 'boleto') AS paid_slips,
           @count(i.status = 'paid' AND kind = 'pix') AS paid_pixs, @count(i.status = 'waitingPayment') AS waiting,
           @count(i.status = 'cancelled') AS cancelled
    FROM load_billings b JOIN load_edges USING (source) LEFT JOIN instrument_nodes i ON instrument_node = target
    GROUP BY ALL
)
GROUP BY ALL
