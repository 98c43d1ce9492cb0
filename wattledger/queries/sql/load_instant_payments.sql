SELECT * EXCLUDE (as_of) FROM dated_instant_payments WHERE as_of = DATE 'infinity'
