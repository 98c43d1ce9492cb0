SELECT * EXCLUDE (as_of) FROM dated_customer_months WHERE as_of = DATE 'infinity'
