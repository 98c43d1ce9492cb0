SELECT * EXCLUDE (as_of) FROM dated_settlement WHERE as_of = DATE 'infinity'
