SELECT * EXCLUDE (as_of) FROM dated_billings WHERE as_of = DATE 'infinity'
