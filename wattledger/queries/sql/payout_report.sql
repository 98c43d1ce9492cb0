SELECT * EXCLUDE (as_of) FROM dated_payouts WHERE as_of = DATE 'infinity'
